-- uses: logged
SELECT run_id AS grp, * FROM logged WHERE data_split = 'test'
