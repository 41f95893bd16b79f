SELECT *, n_correct / n_samples AS accuracy,
    row_number() OVER (ORDER BY sent_at, partition_no, msg_offset) - 1 AS seq,
    row_number() OVER (PARTITION BY msg_key ORDER BY partition_no, msg_offset) - 1 AS key_seq
FROM (
    SELECT partition_no, msg_offset, msg_key, sent_at, count(*) AS n_samples,
        count(*) FILTER (y_true = y_pred) AS n_correct
    FROM result_samples
    GROUP BY ALL
)
