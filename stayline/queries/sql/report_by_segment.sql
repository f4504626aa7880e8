-- uses: logged, latest_accounts
SELECT run_id, feature, category_value,
    count(*) FILTER (true_label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (true_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (true_label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (true_label = 0 AND prediction = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM (
    SELECT * FROM logged LEFT JOIN latest_accounts USING (customer_id)
    WHERE data_split = 'test' AND true_label IN (0, 1) AND prediction IN (0, 1)
) UNPIVOT INCLUDE NULLS (category_value FOR feature IN (
    gender, education_level, marital_status, income_category, card_category
))
GROUP BY run_id, feature, category_value
