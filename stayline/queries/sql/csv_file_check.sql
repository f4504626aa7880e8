-- uses: judged_lines, categories
SELECT file_name, coalesce(len(names), 0)::INTEGER AS n_columns, coalesce(data_lines, 0) AS n_rows,
    coalesce(good, 0) AS n_good,
    array_to_string([name FOR name IN required IF NOT coalesce(list_contains(lower_names, name), false)], ',')
        AS missing_fields,
    n_good > 0 AND missing_fields = '' AS is_valid
FROM (SELECT DISTINCT file_name FROM account_csv)
JOIN (
    SELECT list(feature ORDER BY feature) AS required
    FROM (SELECT feature FROM measures UNION SELECT feature FROM categories UNION SELECT 'attrition_flag')
) ON true
LEFT JOIN headers USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS data_lines, count(*) FILTER (reason IS NULL) AS good
    FROM judged_lines GROUP BY file_name
) USING (file_name)
