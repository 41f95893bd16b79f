SELECT count(*) AS n_rows, count(*) FILTER (y_true = y_pred) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy,
    'Accuracy: ' || round((n_correct * 100000 // nullif(n_rows, 0)) * 0.001, 2) || '%' AS report_line
FROM scored_feed
WHERE y_true IS NOT NULL
