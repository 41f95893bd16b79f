SELECT partition_no, msg_offset, msg_key, key_seq,
    (sum(n_samples) OVER so_far)::BIGINT AS num_processed,
    sum(n_correct) OVER so_far / num_processed AS overall_accuracy
FROM result_scores
WINDOW so_far AS (PARTITION BY msg_key ORDER BY key_seq)
