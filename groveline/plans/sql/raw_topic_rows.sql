SELECT partition_no, msg_offset, row_idx, msg_key, list(value ORDER BY feature_no) AS features,
    y_true AS cover_type
FROM raw_values
GROUP BY ALL
