SELECT producer_id, list(value ORDER BY feature_no) AS features, cover_type
FROM feed_values
GROUP BY row_id, producer_id, cover_type
