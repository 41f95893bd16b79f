SELECT msg_key, count(*) AS n_messages, sum(n_samples)::BIGINT AS num_processed,
    sum(n_correct) / sum(n_samples) AS overall_accuracy, arg_max(sent_at, seq) AS last_sent_at,
    arg_max(msg_offset, seq) AS last_offset, arg_max(accuracy, seq) AS last_accuracy
FROM result_scores
GROUP BY ALL
