SELECT 'accuracy' AS chart, seq AS x, 0::BIGINT AS y, accuracy AS chart_value FROM result_scores
UNION ALL SELECT 'f1_micro', seq, 0, accuracy FROM result_scores
UNION ALL SELECT 'num_processed', seq, 0, sum(n_samples) OVER (ORDER BY seq) FROM result_scores
UNION ALL SELECT 'histogram', y_true, 0, count(*) FROM result_samples GROUP BY y_true
UNION ALL SELECT 'confusion', y_true, y_pred, n_samples FROM result_cells
