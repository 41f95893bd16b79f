SELECT *, count(*) AS n_deliveries
FROM (
    SELECT 'raw_data' AS topic, * FROM raw_messages
    UNION ALL BY NAME SELECT 'processed_data' AS topic, * FROM processed_messages
    UNION ALL BY NAME SELECT 'ml_results' AS topic, * FROM result_messages
)
GROUP BY ALL
