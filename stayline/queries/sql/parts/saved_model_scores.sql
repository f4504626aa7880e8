-- uses: accounts_to_score as to_score, predictions
SELECT {'model_kind': model_kind, 'model_id': model_id} AS grp, churn AS true_label, prediction,
    round(probability, 9) AS score
FROM predictions JOIN to_score USING (id)
WHERE probability IS NOT NULL
