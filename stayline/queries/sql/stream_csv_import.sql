-- uses: good_lines
SELECT file_name, count(good.line_id) AS n_good, count(reason) AS n_rejected,
    count(*) FILTER (attrition_flag = 'Attrited Customer') AS n_attrited,
    count(*) FILTER (list_count([gender, education_level, marital_status, income_category, card_category])
        + list_count([
        customer_age, dependent_count, months_on_book, total_relationship_count, months_inactive_12_mon,
        contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
        total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio
    ]) = 19) AS n_complete
FROM account_csv LEFT JOIN judged_lines USING (line_id, file_name)
LEFT JOIN good_lines AS good USING (line_id, file_name)
GROUP BY file_name
