SELECT partition_no, msg_offset, msg_key, first(partition_no) OVER copies AS original_partition_no,
    first(msg_offset) OVER copies AS original_offset, len(labels) AS n_samples
FROM judged_messages
WHERE topic = 'raw_data' AND status = 'well_formed'
WINDOW copies AS (PARTITION BY msg_key, payload ORDER BY sent_at, partition_no, msg_offset)
QUALIFY row_number() OVER copies > 1
