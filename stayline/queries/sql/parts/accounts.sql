-- The extract with finite measures and the outcome under both rules.
SELECT * REPLACE (
    if(isfinite(credit_limit), credit_limit, NULL) AS credit_limit,
    if(isfinite(avg_open_to_buy), avg_open_to_buy, NULL) AS avg_open_to_buy,
    if(isfinite(total_amt_chng_q4_q1), total_amt_chng_q4_q1, NULL) AS total_amt_chng_q4_q1,
    if(isfinite(total_ct_chng_q4_q1), total_ct_chng_q4_q1, NULL) AS total_ct_chng_q4_q1,
    if(isfinite(avg_utilization_ratio), avg_utilization_ratio, NULL) AS avg_utilization_ratio
),
    coalesce(attrition_flag = 'Attrited Customer', false)::INTEGER AS churn,
    coalesce(attrition_flag != 'Existing Customer', true)::INTEGER AS churn_not_base
FROM card_accounts
