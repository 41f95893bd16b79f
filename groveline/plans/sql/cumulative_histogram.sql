SELECT seq, y_true, (sum(count(row_idx)) OVER (PARTITION BY y_true ORDER BY seq))::BIGINT AS n_samples
FROM (
    SELECT seq, partition_no, msg_offset,
        unnest((SELECT list(DISTINCT y_true) FROM result_samples)) AS y_true
    FROM result_scores
)
LEFT JOIN result_samples USING (partition_no, msg_offset, y_true)
GROUP BY seq, y_true
QUALIFY n_samples > 0
