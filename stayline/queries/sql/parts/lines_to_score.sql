-- uses: good_lines
SELECT line_id AS id, * FROM good_lines
