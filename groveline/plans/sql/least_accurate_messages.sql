SELECT msg_key,
    (row_number() OVER (
        PARTITION BY msg_key ORDER BY accuracy, n_samples DESC, partition_no, msg_offset
    ))::INT AS place,
    partition_no, msg_offset, sent_at, n_samples, accuracy
FROM result_scores
QUALIFY place <= 5
