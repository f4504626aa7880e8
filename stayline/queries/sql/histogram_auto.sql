-- uses: binned_values
SELECT feature, bin, k AS n_bins, low + bin * width / k AS left_edge, low + (bin + 1) * width / k AS right_edge,
    count(*) AS n_values, count(*) / (n * width / k) AS density
FROM binned_values
GROUP BY feature, bin, k, low, width, n
