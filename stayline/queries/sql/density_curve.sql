WITH points AS (
    SELECT point_no::INTEGER AS point_no, low + point_no * (high - low) / 199 AS x, bandwidth
    FROM (
        SELECT min(total_trans_ct) AS low, max(total_trans_ct) AS high,
            stddev_samp(total_trans_ct) * pow(count(total_trans_ct), -0.2) AS bandwidth
        FROM card_accounts
    ), range(200) AS numbers(point_no)
    WHERE low < high
)
SELECT point_no, x, avg(exp(-pow((x - total_trans_ct) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density,
    bandwidth
FROM points, card_accounts
GROUP BY point_no, x, bandwidth
