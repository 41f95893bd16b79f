SELECT seq, partition_no, msg_offset, n_samples,
    (sum(n_samples) OVER (ORDER BY seq))::BIGINT AS num_processed,
    (sum(n_correct) OVER (ORDER BY seq))::BIGINT AS num_correct,
    num_correct / num_processed AS overall_accuracy, overall_accuracy AS overall_f1_micro
FROM result_scores
