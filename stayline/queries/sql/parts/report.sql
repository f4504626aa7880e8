-- The classification report of each group of the relation judged(grp, true_label, prediction).
WITH classes AS (
    SELECT grp, class, count(*) FILTER (true_label = class AND prediction = class) AS hits,
        count(*) FILTER (true_label = class)::DOUBLE AS support,
        coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score
    FROM judged, unnest(list_distinct([true_label, prediction])) AS seen(class)
    GROUP BY grp, class
)
SELECT grp, 0 AS section, class, class::VARCHAR AS row_label, precision, recall, f1_score, support FROM classes
UNION ALL
SELECT grp, 1, 0, 'accuracy', sum(hits) / sum(support) AS accuracy, accuracy, accuracy, accuracy
FROM classes GROUP BY grp
UNION ALL
SELECT grp, 2, 0, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support) FROM classes GROUP BY grp
UNION ALL
SELECT grp, 3, 0, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1_score * support) / sum(support), sum(support)
FROM classes GROUP BY grp
