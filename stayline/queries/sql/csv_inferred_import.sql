-- uses: named_columns, judged_lines
SELECT line_id, column_no, file_name, column_name, inferred_type,
    if(inferred_type = 'long', try_cast(trim(text) AS BIGINT), NULL) AS long_value,
    if(inferred_type = 'double', number, NULL) AS double_value,
    if(inferred_type = 'string', text, NULL) AS string_value,
    NULL::VARCHAR AS reason
FROM cells JOIN named_columns USING (file_name, column_no)
UNION ALL
SELECT line_id, -1, file_name, NULL, NULL, NULL, NULL, NULL, reason
FROM judged_lines
WHERE reason IN ('bad_header', 'bad_quoting', 'too_many_fields')
