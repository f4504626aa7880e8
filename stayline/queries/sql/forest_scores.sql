-- uses: accounts_to_score as to_score, forest_probabilities
SELECT model_id, row_id, probability_0, probability AS probability_1,
    (round(probability, 9) > 0.5)::INTEGER AS prediction
FROM to_score JOIN (SELECT DISTINCT model_id FROM forest_trees) ON true
LEFT JOIN forest_probabilities USING (model_id, id)
