SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
    sum(n_samples)::BIGINT AS n_samples, sum(n_correct) / sum(n_samples) AS accuracy,
    min(accuracy) AS min_accuracy
FROM result_scores
GROUP BY ALL
