WITH known AS (
    SELECT category AS field, category_value AS text FROM saved_rates
    UNION ALL
    SELECT 'attrition_flag', unnest(['Existing Customer', 'Attrited Customer'])
)
SELECT row_id, field,
    CASE WHEN text IS NULL THEN 'missing' WHEN field = 'attrition_flag' THEN 'unmapped_target'
        ELSE 'unknown_category' END
        AS problem,
    text AS found_text
FROM card_accounts UNPIVOT INCLUDE NULLS (text FOR field IN (
    attrition_flag, gender, education_level, marital_status, income_category, card_category
)) ANTI JOIN known USING (field, text)
UNION ALL
SELECT row_id, field, if(value IS NULL, 'missing', 'not_finite'), NULL
FROM card_accounts UNPIVOT INCLUDE NULLS (value FOR field IN (
    customer_age, dependent_count, months_on_book, total_relationship_count, months_inactive_12_mon,
    contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
    total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio
))
WHERE value IS NULL OR NOT isfinite(value)
