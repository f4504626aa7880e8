-- uses: accounts
SELECT * EXCLUDE (churn, churn_not_base) FROM accounts ORDER BY row_id LIMIT 5
