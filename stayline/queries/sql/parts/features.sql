-- One row per feature of each scorable row of the relation to_score, which is identified by id.
WITH usable AS (
    SELECT id, feature, value::DOUBLE AS value
    FROM to_score UNPIVOT (value FOR feature IN (
        customer_age, dependent_count, months_on_book, total_relationship_count, months_inactive_12_mon,
        contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
        total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio
    ))
    UNION ALL
    SELECT id, category || '_churn', rate
    FROM to_score UNPIVOT (category_value FOR category IN (
        gender, education_level, marital_status, income_category, card_category
    )) JOIN saved_rates USING (category, category_value)
)
SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY id) = 19
