-- uses: test_scores as judged, thresholds
WITH kept AS (
    SELECT grp, threshold, tp, fp, n_positive, n_negative
    FROM thresholds
    WINDOW falling AS (PARTITION BY grp ORDER BY threshold DESC)
    QUALIFY lag(tp) OVER falling IS NULL OR lead(tp) OVER falling IS NULL
        OR lead(tp) OVER falling - tp != positives OR lead(fp) OVER falling - fp != negatives
    UNION ALL
    SELECT grp, max(threshold) + 1, 0, 0, n_positive, n_negative FROM thresholds GROUP BY grp, n_positive, n_negative
)
SELECT grp AS run_id, row_number() OVER (PARTITION BY grp ORDER BY tp + fp) - 1 AS point_no, threshold, tp, fp,
    tp / n_positive AS tpr, fp / n_negative AS fpr
FROM kept
WHERE n_positive > 0 AND n_negative > 0
