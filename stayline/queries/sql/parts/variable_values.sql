-- uses: measure_values
-- The finite measures, and the study's outcome as one more.
SELECT row_id, feature, value FROM measure_values
UNION ALL
SELECT row_id, 'churn', churn_not_base FROM accounts
