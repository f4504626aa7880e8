-- Each distinct score of each group of the relation judged(grp, true_label, score), with the rows it flags.
SELECT grp, score AS threshold,
    count(*) FILTER (true_label = 1) AS positives, count(*) FILTER (true_label = 0) AS negatives,
    (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp,
    (sum(positives) OVER whole)::BIGINT AS n_positive, (sum(negatives) OVER whole)::BIGINT AS n_negative
FROM judged
WHERE true_label IN (0, 1) AND isfinite(score)
GROUP BY grp, score
WINDOW whole AS (PARTITION BY grp), falling AS (PARTITION BY grp ORDER BY score DESC)
