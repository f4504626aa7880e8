-- uses: headers
-- One row per data line that fits its header and column of that header; missing values are null.
SELECT *, if(
    regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(text AS DOUBLE)),
    try_cast(text AS DOUBLE), NULL
) AS number
FROM (
    SELECT line_id, file_name, (place - 1)::INTEGER AS column_no,
        if(list_position(lower_names, lower_names[place]) = place, lower_names[place], NULL) AS field,
        if(fields[place] IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
            'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'
        ), NULL, fields[place]) AS text
    FROM split_lines JOIN headers USING (file_name), generate_series(1, len(names)) AS places(place)
    WHERE line_no > 1 AND line_text != '' AND len(fields) <= len(names)
)
