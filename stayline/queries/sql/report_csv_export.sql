-- uses: test_classes as judged, report
SELECT grp AS run_id, (row_number() OVER (PARTITION BY grp ORDER BY section, class))::INTEGER AS line_no,
    row_label, precision, recall, f1_score, support
FROM report
