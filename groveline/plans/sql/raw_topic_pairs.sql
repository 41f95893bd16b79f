SELECT y_true, y_pred, count(*) AS n_samples FROM scored_raw GROUP BY ALL
