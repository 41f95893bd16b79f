SELECT 'producer_' || producer_id AS msg_key, batch_no, count(*) AS n_rows,
    count(*) FILTER (y_true = y_pred) AS n_correct, n_correct / n_rows AS accuracy,
    accuracy AS f1_micro
FROM feed_batches JOIN scored_feed USING (row_id, producer_id)
GROUP BY producer_id, batch_no
HAVING count(y_true) = count(*)
