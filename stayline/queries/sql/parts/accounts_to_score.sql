-- uses: accounts
SELECT row_id AS id, * FROM accounts
