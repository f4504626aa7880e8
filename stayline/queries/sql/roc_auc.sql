-- uses: scores_by_split as judged, areas
SELECT grp.run_id, grp.data_split, n_positive, n_negative, auc FROM areas
