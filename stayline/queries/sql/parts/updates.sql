-- The feed with finite measures and without redelivered rows.
SELECT DISTINCT * REPLACE (
    if(isfinite(credit_limit), credit_limit, NULL) AS credit_limit,
    if(isfinite(avg_open_to_buy), avg_open_to_buy, NULL) AS avg_open_to_buy,
    if(isfinite(total_amt_chng_q4_q1), total_amt_chng_q4_q1, NULL) AS total_amt_chng_q4_q1,
    if(isfinite(total_ct_chng_q4_q1), total_ct_chng_q4_q1, NULL) AS total_ct_chng_q4_q1,
    if(isfinite(avg_utilization_ratio), avg_utilization_ratio, NULL) AS avg_utilization_ratio
)
FROM account_updates
