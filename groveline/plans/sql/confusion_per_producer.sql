SELECT grid.*, count(row_idx) AS n_samples
FROM (FROM (SELECT DISTINCT msg_key FROM result_samples), class_pairs) grid
LEFT JOIN result_samples seen
    ON seen.msg_key IS NOT DISTINCT FROM grid.msg_key
    AND seen.y_true = grid.y_true AND seen.y_pred = grid.y_pred
GROUP BY ALL
