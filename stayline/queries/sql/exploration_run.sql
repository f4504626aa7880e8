-- uses: category_values, binned_values, correlations
WITH items AS (
    SELECT 'category' AS kind, feature, category_value AS item, attrition_flag FROM category_values
    UNION ALL
    SELECT 'histogram', feature, bin::VARCHAR, attrition_flag FROM binned_values
)
SELECT kind AS section, feature, item, NULL::VARCHAR AS attrition_flag, count(*)::DOUBLE AS value
FROM items GROUP BY ALL
UNION ALL
SELECT kind || '_by_flag', feature, item, attrition_flag, count(*)
FROM items WHERE attrition_flag IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'correlation', x, y, NULL, r FROM correlations WHERE 'churn' NOT IN (x, y)
