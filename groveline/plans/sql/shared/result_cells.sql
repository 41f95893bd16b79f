SELECT y_true, y_pred, count(row_idx) AS n_samples
FROM class_pairs LEFT JOIN result_samples USING (y_true, y_pred)
GROUP BY ALL
