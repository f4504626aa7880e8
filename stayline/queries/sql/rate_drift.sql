-- uses: rates
SELECT category, category_value, coalesce(n, 0) AS n, seen.rate AS current_rate, saved.rate AS saved_rate,
    seen.rate - saved.rate AS drift,
    CASE WHEN saved.rate IS NULL THEN 'new' WHEN seen.rate IS NULL THEN 'gone' ELSE 'both' END AS status
FROM (SELECT feature AS category, * FROM rates) AS seen FULL JOIN saved_rates AS saved USING (category, category_value)
