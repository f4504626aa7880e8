-- uses: saved_model_scores as judged, report, areas
SELECT grp.model_kind, grp.model_id, row_label, precision, recall, f1_score, support, auc
FROM report JOIN areas USING (grp)
