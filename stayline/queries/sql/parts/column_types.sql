-- uses: cells
-- The kinds of value in each column of each file, and the type that holds them.
SELECT file_name, column_no, if(name = '', 'Unnamed: ' || column_no, name) AS column_name,
    count(line_id) - count(text) AS n_missing,
    count(*) FILTER (regexp_full_match(text, ' *[+-]?[0-9]{1,18} *')) AS n_integer,
    count(number) - n_integer AS n_decimal,
    count(text) - count(number) AS n_text,
    CASE WHEN n_text > 0 OR count(line_id) = 0 THEN 'string' WHEN n_integer = count(line_id) THEN 'long'
        ELSE 'double' END
        AS inferred_type
FROM (SELECT file_name, unnest(names) AS name, (generate_subscripts(names, 1) - 1)::INTEGER AS column_no FROM headers)
LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no, name
