WITH texts AS (SELECT *, try(decode(payload)) AS text FROM topic_messages),
bodies AS (SELECT *, CASE WHEN json_valid(text) THEN json(text) END AS body FROM texts),
with_items AS (
    SELECT *, CASE
        WHEN topic = 'processed_data' THEN json_extract(body, '$.normalized_features[*]')
        WHEN topic = 'ml_results' THEN json_extract(body, '$.y_pred[*]')
        WHEN json_type(body) = 'OBJECT' THEN [body]
        ELSE json_extract(body, '$[*]')
    END AS items
    FROM bodies
),
with_labels AS (
    SELECT *, if(
        topic = 'raw_data',
        [json_extract(item, '$.Cover_Type') FOR item IN items],
        json_extract(body, '$.y_true[*]')
    ) AS labels
    FROM with_items
)
SELECT * EXCLUDE (text, body), CASE
    WHEN body IS NULL THEN 'undecodable'
    WHEN body::VARCHAR IN ('null', '[]', '{}') THEN 'empty'
    WHEN topic != 'raw_data' AND json_extract(body, '$.y_true')::VARCHAR = '[]'
        AND json_extract(body, if(topic = 'ml_results', '$.y_pred', '$.normalized_features'))::VARCHAR
            = '[]' THEN 'empty'
    WHEN len(labels) = 0 OR len(labels) != len(items) THEN 'misshapen'
    WHEN false IN [
        coalesce(abs(number) < 1e9 AND number = floor(number), false)
        FOR number IN [
            try_cast(concat(item) AS DOUBLE)
            FOR item IN if(topic = 'ml_results', items || labels, labels)
        ]
    ] THEN 'misshapen'
    WHEN topic = 'processed_data' AND false IN [
        json_array_length(item) = 54
            AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(item, '$[*]'))
        FOR item IN items
    ] THEN 'misshapen'
    ELSE 'well_formed'
END AS status
FROM with_labels
