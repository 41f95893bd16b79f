SELECT *, (count(*) OVER (PARTITION BY producer_id, batch_no))::INT AS batch_rows FROM feed_batches
