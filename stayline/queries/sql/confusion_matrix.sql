-- uses: classes_by_split as judged
WITH classes AS (SELECT DISTINCT grp, unnest([true_label, prediction]) AS class FROM judged)
SELECT grp.run_id, grp.data_split, true_label, prediction, count(prediction_id) AS n
FROM classes AS actual(grp, true_label)
JOIN classes AS said(grp, prediction) USING (grp)
LEFT JOIN judged USING (grp, true_label, prediction)
GROUP BY grp, true_label, prediction
