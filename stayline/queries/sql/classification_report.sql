-- uses: classes_by_split as judged, report
SELECT grp.run_id, grp.data_split, row_label, precision, recall, f1_score, support FROM report
