-- uses: accounts
SELECT *, (dense_rank() OVER (ORDER BY x) - 1)::INTEGER AS x_pos,
    (dense_rank() OVER (ORDER BY y) - 1)::INTEGER AS y_pos,
    coalesce(floor((rate - min(rate) OVER ()) / nullif(max(rate) OVER () - min(rate) OVER (), 0) * 255), 255)::INTEGER
        AS color_index,
    coalesce(((n - min(n) OVER ()) * 0.99::DOUBLE / nullif(max(n) OVER () - min(n) OVER (), 0) + 0.01) * 500, 500)
        AS marker_size
FROM (
    SELECT education_level AS x, income_category AS y, count(*) AS n, sum(churn) / count(*) AS rate
    FROM accounts WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
)
