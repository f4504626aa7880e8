-- uses: updates
SELECT update_id AS id, * FROM updates
