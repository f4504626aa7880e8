-- uses: split_lines
SELECT file_name, fields AS names,
    [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN fields] AS lower_names
FROM split_lines
WHERE line_no = 1 AND fields IS NOT NULL
