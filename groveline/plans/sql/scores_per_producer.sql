WITH totals AS (
    SELECT msg_key, count(*) AS n_messages, sum(n_samples)::BIGINT AS n_samples,
        sum(n_correct) / sum(n_samples) AS accuracy
    FROM result_scores
    GROUP BY ALL
),
labels AS (
    SELECT msg_key, label, avg(is_hit::INT) AS f1
    FROM (SELECT msg_key, unnest([y_true, y_pred]) AS label, y_true = y_pred AS is_hit FROM result_samples)
    GROUP BY ALL
),
mistakes AS (
    SELECT msg_key, y_true, y_pred, count(*) AS n
    FROM result_samples
    WHERE y_true != y_pred
    GROUP BY msg_key, y_true, y_pred
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY n DESC, y_true, y_pred) = 1
)
SELECT totals.*,
    (SELECT avg(f1) FROM labels WHERE labels.msg_key IS NOT DISTINCT FROM totals.msg_key) AS f1_macro,
    y_true AS mistake_true, y_pred AS mistake_pred, coalesce(n, 0) AS mistake_count
FROM totals LEFT JOIN mistakes ON mistakes.msg_key IS NOT DISTINCT FROM totals.msg_key
