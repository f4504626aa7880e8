-- uses: accounts
-- One row per account and finite measure.
SELECT row_id, attrition_flag, churn, feature, value::DOUBLE AS value
FROM accounts UNPIVOT (value FOR feature IN (
    customer_age, dependent_count, months_on_book, total_relationship_count, months_inactive_12_mon,
    contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
    total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio
))
