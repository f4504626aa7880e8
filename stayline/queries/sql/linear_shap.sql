-- uses: accounts_to_score as to_score, features, weights
SELECT model_id, id AS row_id, any_value(intercept) + sum(weight * mean) AS base_value,
    any_value(intercept) + sum(weight * value) AS log_odds,
    max(weight * (value - mean)) FILTER (feature = 'customer_age') AS shap_customer_age,
    max(weight * (value - mean)) FILTER (feature = 'dependent_count') AS shap_dependent_count,
    max(weight * (value - mean)) FILTER (feature = 'months_on_book') AS shap_months_on_book,
    max(weight * (value - mean)) FILTER (feature = 'total_relationship_count') AS shap_total_relationship_count,
    max(weight * (value - mean)) FILTER (feature = 'months_inactive_12_mon') AS shap_months_inactive_12_mon,
    max(weight * (value - mean)) FILTER (feature = 'contacts_count_12_mon') AS shap_contacts_count_12_mon,
    max(weight * (value - mean)) FILTER (feature = 'credit_limit') AS shap_credit_limit,
    max(weight * (value - mean)) FILTER (feature = 'total_revolving_bal') AS shap_total_revolving_bal,
    max(weight * (value - mean)) FILTER (feature = 'avg_open_to_buy') AS shap_avg_open_to_buy,
    max(weight * (value - mean)) FILTER (feature = 'total_amt_chng_q4_q1') AS shap_total_amt_chng_q4_q1,
    max(weight * (value - mean)) FILTER (feature = 'total_trans_amt') AS shap_total_trans_amt,
    max(weight * (value - mean)) FILTER (feature = 'total_trans_ct') AS shap_total_trans_ct,
    max(weight * (value - mean)) FILTER (feature = 'total_ct_chng_q4_q1') AS shap_total_ct_chng_q4_q1,
    max(weight * (value - mean)) FILTER (feature = 'avg_utilization_ratio') AS shap_avg_utilization_ratio,
    max(weight * (value - mean)) FILTER (feature = 'gender_churn') AS shap_gender_churn,
    max(weight * (value - mean)) FILTER (feature = 'education_level_churn') AS shap_education_level_churn,
    max(weight * (value - mean)) FILTER (feature = 'marital_status_churn') AS shap_marital_status_churn,
    max(weight * (value - mean)) FILTER (feature = 'income_category_churn') AS shap_income_category_churn,
    max(weight * (value - mean)) FILTER (feature = 'card_category_churn') AS shap_card_category_churn
FROM (SELECT *, avg(value) OVER (PARTITION BY feature) AS mean FROM features) JOIN weights USING (feature)
GROUP BY model_id, id
