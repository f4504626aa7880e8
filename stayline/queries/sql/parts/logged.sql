-- The prediction log without redelivered rows.
SELECT DISTINCT * FROM prediction_log
