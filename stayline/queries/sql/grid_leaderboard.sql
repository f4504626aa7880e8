-- uses: classes_by_split as judged
SELECT run_id, search_id, cell_no, params.criterion, params.max_depth, params.max_features, params.n_estimators,
    n_folds, mean_accuracy,
    (row_number() OVER (
        PARTITION BY search_id ORDER BY round(mean_accuracy, 9) DESC, cell_no NULLS LAST, run_id
    ))::INTEGER AS cell_rank
FROM (
    SELECT run_id, count(*)::INTEGER AS n_folds, avg(accuracy) AS mean_accuracy
    FROM (
        SELECT run_id, avg((true_label = prediction)::INTEGER) AS accuracy
        FROM judged WHERE data_split = 'cv' AND fold IS NOT NULL GROUP BY run_id, fold
    ) GROUP BY run_id
) JOIN scoring_runs USING (run_id)
WHERE search_id IS NOT NULL
