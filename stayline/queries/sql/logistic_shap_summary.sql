-- uses: accounts_to_score as to_score, features, weights
SELECT model_id, feature, if(low = high, 0, least(9, floor((value - low) * 10 / (high - low))))::INTEGER AS bin,
    count(*) AS n, avg(value) AS mean_value, avg(weight * (value - mean)) AS mean_shap,
    min(weight * (value - mean)) AS min_shap, max(weight * (value - mean)) AS max_shap
FROM features
JOIN (SELECT feature, avg(value) AS mean, min(value) AS low, max(value) AS high FROM features GROUP BY feature)
    USING (feature)
JOIN weights USING (feature)
GROUP BY ALL
