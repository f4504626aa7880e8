SELECT model_id, intercept, unnest(feature_names) AS feature, unnest(coefficients) AS weight FROM linear_models
