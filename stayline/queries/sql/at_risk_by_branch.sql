-- uses: accounts_to_score as to_score, log_odds, latest_accounts
SELECT model_id, branch_code,
    (row_number() OVER (PARTITION BY model_id, branch_code ORDER BY round(log_odds, 9) DESC, customer_id))::INTEGER
        AS risk_rank,
    customer_id, probability
FROM latest_accounts JOIN log_odds ON id = row_id
WHERE attrition_flag = 'Existing Customer'
QUALIFY risk_rank <= 10
