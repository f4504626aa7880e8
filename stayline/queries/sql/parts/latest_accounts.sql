-- uses: accounts
SELECT * FROM accounts
WHERE customer_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
