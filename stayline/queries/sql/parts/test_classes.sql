-- uses: logged
SELECT run_id AS grp, * FROM logged WHERE data_split = 'test' AND true_label IS NOT NULL AND prediction IS NOT NULL
