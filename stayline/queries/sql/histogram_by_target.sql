-- uses: binned_values
SELECT feature, attrition_flag, bin, low + bin * width / k AS left_edge, low + (bin + 1) * width / k AS right_edge,
    count(*) AS n_values
FROM binned_values
WHERE attrition_flag IS NOT NULL
GROUP BY feature, attrition_flag, bin, k, low, width
