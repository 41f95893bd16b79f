SELECT topic, partition_no, msg_offset, msg_key, sent_at,
    (generate_subscripts(items, 1) - 1)::INT AS row_idx,
    unnest(items) AS item, unnest(labels)::DOUBLE::BIGINT AS y_true
FROM judged_messages
WHERE status = 'well_formed'
