-- uses: updates_to_score as to_score, predictions
SELECT update_id, model_kind, model_id, customer_id, probability, prediction FROM predictions JOIN to_score USING (id)
