-- uses: accounts
SELECT row_id, churn, (ntile(5) OVER (PARTITION BY churn ORDER BY row_id) - 1)::INTEGER AS fold FROM accounts
