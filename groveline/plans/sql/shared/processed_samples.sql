SELECT partition_no, msg_offset, row_idx, msg_key, y_true,
    [if(isfinite(number), number, NULL) FOR number IN item::DOUBLE[]] AS vector
FROM message_samples
WHERE topic = 'processed_data'
