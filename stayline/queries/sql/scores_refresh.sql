-- uses: images_to_score as to_score, log_odds
SELECT model_id, customer_id, max(score) FILTER (NOT id.is_update) AS old_probability,
    if(bool_or(id.is_update), max(score) FILTER (id.is_update), old_probability) AS probability,
    bool_or(id.is_update) AS rescored
FROM to_score JOIN linear_models ON true
LEFT JOIN (SELECT model_id, id, probability AS score FROM log_odds) USING (model_id, id)
GROUP BY model_id, customer_id
