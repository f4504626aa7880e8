-- uses: variable_values
SELECT feature, bin::INTEGER AS bin, low + bin * (high - low) / 10 AS left_edge,
    low + (bin + 1) * (high - low) / 10 AS right_edge,
    count(*) FILTER (least(9, floor((value - low) * 10 / (high - low))) = bin) AS n_values
FROM variable_values
JOIN (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM variable_values GROUP BY feature
) USING (feature), range(10) AS bins(bin)
GROUP BY feature, bin, low, high
