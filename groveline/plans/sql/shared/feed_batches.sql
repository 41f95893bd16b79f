SELECT row_id, producer_id, place // size AS batch_no, (place % size)::INT AS row_idx
FROM (
    SELECT row_id, producer_id, if(batch_size >= 1, batch_size, 32) AS size,
        row_number() OVER (PARTITION BY producer_id ORDER BY row_id) - 1 AS place
    FROM feed_rows LEFT JOIN producers USING (producer_id)
)
