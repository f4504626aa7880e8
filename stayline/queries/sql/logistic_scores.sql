-- uses: accounts_to_score as to_score, log_odds
SELECT model_id, row_id, log_odds, 1 / (1 + exp(log_odds)) AS probability_0, probability AS probability_1,
    (log_odds > 0)::INTEGER AS prediction
FROM to_score JOIN linear_models ON true LEFT JOIN log_odds USING (model_id, id)
