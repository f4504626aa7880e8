"""Training, hyperparameter search, persistence, scoring and explainability for logistic models and random forests."""
