SELECT received_day, feature, count(value) AS n, count(*) - n AS n_missing, avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, feature,
        if(isfinite(given), given, NULL) AS value
    FROM account_updates UNPIVOT INCLUDE NULLS (given FOR feature IN (
        customer_age, dependent_count, months_on_book, total_relationship_count, months_inactive_12_mon,
        contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
        total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio
    ))
)
GROUP BY received_day, feature
