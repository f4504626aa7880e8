-- uses: thresholds
SELECT grp, n_positive, n_negative,
    sum(positives * (n_negative - fp + negatives / 2)) / nullif(n_positive * n_negative, 0) AS auc
FROM thresholds
GROUP BY grp, n_positive, n_negative
