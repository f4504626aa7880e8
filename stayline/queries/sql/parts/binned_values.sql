-- uses: measure_values
-- Each finite value with its automatic bin.
SELECT feature, attrition_flag, n, k, low, width,
    if(k = 1, 0, least(k - 1, floor((value - low) * k / width)::BIGINT)) AS bin
FROM measure_values JOIN (
    SELECT feature, count(*) AS n, max(value) - min(value) AS span,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        if(span = 0, 1, ceil(greatest(log2(n) + 1, if(iqr = 0, 0, span * cbrt(n) / (2 * iqr)))))::BIGINT AS k,
        if(span = 0, min(value) - 0.5, min(value)) AS low,
        if(span = 0, 1, span) AS width
    FROM measure_values
    GROUP BY feature
) USING (feature)
