SELECT partition_no, msg_offset, msg_key, key_seq, n_samples, n_correct, accuracy,
    2 * n_correct / (2 * n_correct + 2 * (n_samples - n_correct)) AS f1_micro
FROM result_scores
