-- uses: test_scores as judged, thresholds
SELECT grp AS run_id, threshold, tp, fp, n_positive - tp AS fn, tp / (tp + fp) AS precision, tp / n_positive AS recall,
    2 * tp / (2 * tp + fp + fn) AS f1_score
FROM thresholds
WHERE n_positive > 0
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY f1_score DESC, threshold DESC) = 1
