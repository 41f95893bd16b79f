SELECT seq, partition_no, msg_offset, list(n ORDER BY y_true, y_pred) AS cell_counts
FROM (
    SELECT seq, partition_no, msg_offset, y_true, y_pred,
        (sum(count(row_idx)) OVER (PARTITION BY y_true, y_pred ORDER BY seq))::BIGINT AS n
    FROM (FROM result_scores, class_pairs)
    LEFT JOIN result_samples USING (partition_no, msg_offset, y_true, y_pred)
    GROUP BY seq, partition_no, msg_offset, y_true, y_pred
)
GROUP BY ALL
