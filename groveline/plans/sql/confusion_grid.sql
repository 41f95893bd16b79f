SELECT y_true, class_name, n[1] AS pred_1, n[2] AS pred_2, n[3] AS pred_3, n[4] AS pred_4,
    n[5] AS pred_5, n[6] AS pred_6, n[7] AS pred_7, list_sum(n)::BIGINT AS n_samples
FROM (SELECT y_true, list(n_samples ORDER BY y_pred) AS n FROM result_cells GROUP BY ALL)
JOIN cover_classes ON cover_type = y_true
