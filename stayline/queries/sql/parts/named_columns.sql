-- uses: column_types
-- Each file's columns with their types; a name's k-th exact repeat ends in .k.
SELECT file_name, column_no, inferred_type, column_name || if(repeats = 0, '', '.' || repeats) AS column_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, column_name ORDER BY column_no) - 1 AS repeats
    FROM column_types
)
