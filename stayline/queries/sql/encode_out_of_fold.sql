-- uses: category_values, folds
SELECT row_id, folds.churn, fold,
    max(rate) FILTER (feature = 'gender') AS gender_churn,
    max(rate) FILTER (feature = 'education_level') AS education_level_churn,
    max(rate) FILTER (feature = 'marital_status') AS marital_status_churn,
    max(rate) FILTER (feature = 'income_category') AS income_category_churn,
    max(rate) FILTER (feature = 'card_category') AS card_category_churn
FROM folds LEFT JOIN (
    SELECT row_id, feature, round_even(sum(folds.churn) OVER others / count(*) OVER others * 100, 0) / 100 AS rate
    FROM category_values JOIN folds USING (row_id)
    WINDOW others AS (
        PARTITION BY feature, category_value ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
) USING (row_id)
GROUP BY row_id, folds.churn, fold
