SELECT partition_no, msg_offset, row_idx, msg_key, sent_at, y_true, item::DOUBLE::BIGINT AS y_pred
FROM message_samples
WHERE topic = 'ml_results'
