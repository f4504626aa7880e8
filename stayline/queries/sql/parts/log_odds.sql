-- uses: features, weights
SELECT model_id, id, any_value(intercept) + sum(weight * value) AS log_odds, 1 / (1 + exp(-log_odds)) AS probability
FROM features JOIN weights USING (feature)
GROUP BY model_id, id
