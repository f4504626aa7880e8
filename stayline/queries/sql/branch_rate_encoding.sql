-- uses: accounts
SELECT row_id, branch_code, churn, branch_rows, branch_code_churn
FROM accounts LEFT JOIN (
    SELECT branch_code, count(*) AS branch_rows, round_even(sum(churn) / count(*) * 100, 0) / 100 AS branch_code_churn
    FROM accounts GROUP BY branch_code
) USING (branch_code)
