-- uses: logged
SELECT {'run_id': run_id, 'data_split': data_split} AS grp, * FROM logged
WHERE true_label IS NOT NULL AND prediction IS NOT NULL
