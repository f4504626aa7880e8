-- uses: log_odds, forest_probabilities
-- One row per row of to_score and saved model; null where the row is not scorable.
SELECT id, model_kind, model_id, probability, (round(probability, 9) > 0.5)::INTEGER AS prediction
FROM to_score
JOIN (
    SELECT 'logistic' AS model_kind, model_id FROM linear_models UNION SELECT 'forest', model_id FROM forest_trees
) ON true
LEFT JOIN (
    SELECT id, 'logistic' AS model_kind, model_id, probability FROM log_odds
    UNION ALL
    SELECT id, 'forest', model_id, probability FROM forest_probabilities
) USING (id, model_kind, model_id)
