SELECT partition_no, msg_offset, msg_key, list(y_pred ORDER BY row_idx) AS y_pred,
    list(y_true ORDER BY row_idx) AS y_true
FROM scored_raw
GROUP BY ALL
