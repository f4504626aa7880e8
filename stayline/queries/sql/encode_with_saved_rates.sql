-- uses: updates
SELECT update_id, customer_id,
    max(rate) FILTER (category = 'gender') AS gender_churn,
    max(rate) FILTER (category = 'education_level') AS education_level_churn,
    max(rate) FILTER (category = 'marital_status') AS marital_status_churn,
    max(rate) FILTER (category = 'income_category') AS income_category_churn,
    max(rate) FILTER (category = 'card_category') AS card_category_churn,
    (count(category_value) - count(rate))::INTEGER AS n_unseen
FROM updates UNPIVOT INCLUDE NULLS (category_value FOR category IN (
    gender, education_level, marital_status, income_category, card_category
)) LEFT JOIN saved_rates USING (category, category_value)
GROUP BY update_id, customer_id
