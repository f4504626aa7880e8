-- uses: judged_lines
SELECT line_id, file_name,
    (max(text) FILTER (field = 'customer_id'))::BIGINT AS customer_id,
    max(text) FILTER (field = 'branch_code') AS branch_code,
    max(text) FILTER (field = 'attrition_flag') AS attrition_flag,
    max(text) FILTER (field = 'gender') AS gender,
    max(text) FILTER (field = 'education_level') AS education_level,
    max(text) FILTER (field = 'marital_status') AS marital_status,
    max(text) FILTER (field = 'income_category') AS income_category,
    max(text) FILTER (field = 'card_category') AS card_category,
    max(number) FILTER (field = 'customer_age') AS customer_age,
    max(number) FILTER (field = 'dependent_count') AS dependent_count,
    max(number) FILTER (field = 'months_on_book') AS months_on_book,
    max(number) FILTER (field = 'total_relationship_count') AS total_relationship_count,
    max(number) FILTER (field = 'months_inactive_12_mon') AS months_inactive_12_mon,
    max(number) FILTER (field = 'contacts_count_12_mon') AS contacts_count_12_mon,
    max(number) FILTER (field = 'credit_limit') AS credit_limit,
    max(number) FILTER (field = 'total_revolving_bal') AS total_revolving_bal,
    max(number) FILTER (field = 'avg_open_to_buy') AS avg_open_to_buy,
    max(number) FILTER (field = 'total_amt_chng_q4_q1') AS total_amt_chng_q4_q1,
    max(number) FILTER (field = 'total_trans_amt') AS total_trans_amt,
    max(number) FILTER (field = 'total_trans_ct') AS total_trans_ct,
    max(number) FILTER (field = 'total_ct_chng_q4_q1') AS total_ct_chng_q4_q1,
    max(number) FILTER (field = 'avg_utilization_ratio') AS avg_utilization_ratio
FROM judged_lines JOIN cells USING (line_id, file_name)
WHERE reason IS NULL
GROUP BY line_id, file_name
