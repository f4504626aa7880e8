-- uses: named_columns
WITH named AS (FROM cells JOIN named_columns USING (file_name, column_no)),
numbers AS (FROM named WHERE inferred_type != 'string')
SELECT file_name, column_no, column_name, unnest(['rows', 'missing']) AS statistic, -1 AS other_column_no,
    unnest([count(*), count(*) - count(text)])::DOUBLE AS value
FROM named
GROUP BY file_name, column_no, column_name
UNION ALL
SELECT file_name, column_no, column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']), -1,
    unnest([
        count(number), avg(number), stddev_samp(number), min(number),
        quantile_cont(number, 0.25), quantile_cont(number, 0.5), quantile_cont(number, 0.75), max(number)
    ])
FROM numbers
GROUP BY file_name, column_no, column_name
UNION ALL
SELECT x.file_name, x.column_no, x.column_name, 'r', y.column_no, nullif(corr(x.number, y.number), 'NaN'::DOUBLE)
FROM numbers AS x JOIN numbers AS y USING (line_id)
GROUP BY x.file_name, x.column_no, x.column_name, y.column_no
