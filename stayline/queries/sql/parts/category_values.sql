-- uses: accounts
-- One row per account and non-null category.
SELECT row_id, attrition_flag, churn, feature, category_value
FROM accounts UNPIVOT (category_value FOR feature IN (
    gender, education_level, marital_status, income_category, card_category
))
