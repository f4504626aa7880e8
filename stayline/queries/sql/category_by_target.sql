-- uses: category_values
WITH counts AS (
    SELECT feature, category_value, attrition_flag, count(*) AS found
    FROM category_values WHERE attrition_flag IS NOT NULL GROUP BY ALL
)
SELECT feature, category_value, attrition_flag, coalesce(found, 0) AS n,
    n / sum(n) OVER (PARTITION BY feature, category_value) AS share
FROM (SELECT DISTINCT feature, category_value FROM counts)
JOIN (SELECT DISTINCT feature, attrition_flag FROM counts) USING (feature)
LEFT JOIN counts USING (feature, category_value, attrition_flag)
