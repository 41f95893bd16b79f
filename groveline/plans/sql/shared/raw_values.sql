SELECT * EXCLUDE (number), if(isfinite(number), number, NULL) AS value
FROM (
    SELECT partition_no, msg_offset, row_idx, msg_key, y_true, feature_no,
        try_cast(concat(json_extract(item, '$.' || feature)) AS DOUBLE) AS number
    FROM message_samples, feature_names
    WHERE topic = 'raw_data'
)
