-- uses: judged_lines
SELECT line_id, file_name, line_no, reason, bad_field, line_text FROM judged_lines WHERE reason IS NOT NULL
