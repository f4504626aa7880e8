-- uses: lines_to_score as to_score, predictions
SELECT line_id, model_kind, model_id, customer_id, probability, prediction FROM predictions JOIN to_score USING (id)
