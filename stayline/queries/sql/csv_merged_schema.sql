-- uses: column_types
WITH named AS (
    SELECT *, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM column_types
    QUALIFY row_number() OVER (PARTITION BY file_name, name ORDER BY column_no) = 1
), merged AS (
    SELECT name AS column_name, min(column_no) AS first_column_no, count(*) AS n_files,
        ((SELECT sum(n_missing + n_integer + n_decimal + n_text) FROM column_types WHERE column_no = 0)
            - sum(n_integer + n_decimal + n_text))::BIGINT AS n_missing,
        sum(n_integer)::BIGINT AS n_integer, sum(n_decimal)::BIGINT AS n_decimal, sum(n_text)::BIGINT AS n_text
    FROM named
    GROUP BY name
)
SELECT *,
    CASE WHEN n_text > 0 OR n_missing + n_integer + n_decimal = 0 THEN 'string'
        WHEN n_missing + n_decimal = 0 THEN 'long'
        ELSE 'double' END AS inferred_type
FROM merged
