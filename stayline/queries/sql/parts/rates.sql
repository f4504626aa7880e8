-- uses: category_values
SELECT feature, category_value, count(*) AS n, sum(churn)::BIGINT AS n_churn, n_churn / n AS rate,
    round_even(rate * 100, 0) / 100 AS rounded_rate
FROM category_values
GROUP BY feature, category_value
