-- uses: classes_by_split as judged
WITH figures AS (
    SELECT run_id, data_split, count(*) AS n, avg((true_label = prediction)::INTEGER) AS accuracy,
        coalesce(2 * count(*) FILTER (true_label = 1 AND prediction = 1)
            / nullif(count(*) FILTER (true_label = 1) + count(*) FILTER (prediction = 1), 0), 0) AS f1
    FROM judged GROUP BY run_id, data_split
)
SELECT run_id, model_kind, params.max_depth, train.n AS train_n, test.n AS test_n, train.accuracy AS train_accuracy,
    test.accuracy AS test_accuracy, train.f1 AS train_f1, test.f1 AS test_f1,
    train.accuracy - test.accuracy AS accuracy_gap
FROM figures AS train JOIN figures AS test USING (run_id) LEFT JOIN scoring_runs USING (run_id)
WHERE train.data_split = 'train' AND test.data_split = 'test'
