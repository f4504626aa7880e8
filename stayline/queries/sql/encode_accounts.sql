-- uses: rates
SELECT * EXCLUDE (branch_code, attrition_flag, churn_not_base, gender, education_level, marital_status,
    income_category, card_category)
FROM accounts LEFT JOIN (
    SELECT row_id,
        max(rounded_rate) FILTER (feature = 'gender') AS gender_churn,
        max(rounded_rate) FILTER (feature = 'education_level') AS education_level_churn,
        max(rounded_rate) FILTER (feature = 'marital_status') AS marital_status_churn,
        max(rounded_rate) FILTER (feature = 'income_category') AS income_category_churn,
        max(rounded_rate) FILTER (feature = 'card_category') AS card_category_churn
    FROM category_values JOIN rates USING (feature, category_value)
    GROUP BY row_id
) USING (row_id)
