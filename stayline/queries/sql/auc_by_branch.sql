-- uses: branch_scores as judged, areas
SELECT grp.model_id, grp.branch_code, n_positive, n_negative, auc FROM areas
