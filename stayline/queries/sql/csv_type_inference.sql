-- uses: column_types
SELECT * FROM column_types
