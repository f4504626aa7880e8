-- uses: accounts_to_score as to_score, log_odds
SELECT {'model_id': model_id, 'branch_code': branch_code} AS grp, churn AS true_label, round(log_odds, 9) AS score
FROM log_odds JOIN to_score USING (id)
