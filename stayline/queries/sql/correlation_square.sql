-- uses: correlations
SELECT x AS feature,
    max(r) FILTER (y = 'customer_age') AS customer_age,
    max(r) FILTER (y = 'dependent_count') AS dependent_count,
    max(r) FILTER (y = 'months_on_book') AS months_on_book,
    max(r) FILTER (y = 'total_relationship_count') AS total_relationship_count,
    max(r) FILTER (y = 'months_inactive_12_mon') AS months_inactive_12_mon,
    max(r) FILTER (y = 'contacts_count_12_mon') AS contacts_count_12_mon,
    max(r) FILTER (y = 'credit_limit') AS credit_limit,
    max(r) FILTER (y = 'total_revolving_bal') AS total_revolving_bal,
    max(r) FILTER (y = 'avg_open_to_buy') AS avg_open_to_buy,
    max(r) FILTER (y = 'total_amt_chng_q4_q1') AS total_amt_chng_q4_q1,
    max(r) FILTER (y = 'total_trans_amt') AS total_trans_amt,
    max(r) FILTER (y = 'total_trans_ct') AS total_trans_ct,
    max(r) FILTER (y = 'total_ct_chng_q4_q1') AS total_ct_chng_q4_q1,
    max(r) FILTER (y = 'avg_utilization_ratio') AS avg_utilization_ratio
FROM correlations
WHERE x != 'churn'
GROUP BY x
