SELECT y_true, y_pred,
    (row_number() OVER (PARTITION BY y_true, y_pred ORDER BY margin DESC, row_id))::INT AS place,
    row_id, producer_id, margin
FROM (SELECT *, scores[y_pred] - scores[y_true] AS margin FROM scored_feed)
WHERE y_true BETWEEN 1 AND 7 AND y_true != y_pred
QUALIFY place <= 10
