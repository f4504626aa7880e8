-- uses: saved_model_scores as judged, thresholds
SELECT grp.model_kind, grp.model_id, percent::INTEGER AS fpr_percent, found AS tp, found / n_positive AS tpr,
    found = max(found) OVER (PARTITION BY percent) AS is_best
FROM (
    SELECT grp, percent, n_positive, max(if(100 * fp <= percent * n_negative, tp, 0)) AS found
    FROM thresholds, range(101) AS percents(percent)
    WHERE n_positive > 0 AND n_negative > 0
    GROUP BY grp, percent, n_positive
)
