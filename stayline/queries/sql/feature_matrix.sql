-- uses: accounts
SELECT row_id, churn_not_base AS churn, [
    customer_age, dependent_count, months_on_book, total_relationship_count, months_inactive_12_mon,
    contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
    total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio,
    if(gender IS NULL, NULL, avg(churn_not_base) OVER (PARTITION BY gender)),
    if(education_level IS NULL, NULL, avg(churn_not_base) OVER (PARTITION BY education_level)),
    if(marital_status IS NULL, NULL, avg(churn_not_base) OVER (PARTITION BY marital_status)),
    if(income_category IS NULL, NULL, avg(churn_not_base) OVER (PARTITION BY income_category)),
    if(card_category IS NULL, NULL, avg(churn_not_base) OVER (PARTITION BY card_category))
]::DOUBLE[] AS features
FROM accounts
QUALIFY list_count(features) = 19
