-- uses: cells, measures
-- Each data line with the reason why it is not a good line, if any.
SELECT line_id, file_name, line_no, line_text,
    CASE WHEN names IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN has_bad_id THEN 'bad_id'
        WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason,
    if(reason = 'bad_number', first_bad, NULL) AS bad_field
FROM split_lines
LEFT JOIN headers USING (file_name)
LEFT JOIN (
    SELECT line_id, bool_or(field = 'customer_id' AND NOT regexp_full_match(text, '[0-9]{1,18}')) AS has_bad_id,
        arg_min(field, place) FILTER (text IS NOT NULL AND number IS NULL) AS first_bad
    FROM cells LEFT JOIN measures ON field = feature
    GROUP BY line_id
) USING (line_id)
WHERE line_no > 1 AND line_text != ''
