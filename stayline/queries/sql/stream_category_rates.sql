-- uses: newest_updates
SELECT feature, category_value, count(*) AS n, count(*) FILTER (attrition_flag = 'Attrited Customer') AS n_churn,
    round_even(n_churn / n * 100, 0) / 100 AS rate
FROM newest_updates UNPIVOT (category_value FOR feature IN (
    gender, education_level, marital_status, income_category, card_category
))
GROUP BY feature, category_value
