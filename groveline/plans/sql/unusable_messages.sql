SELECT topic, partition_no, msg_offset, msg_key, status AS reason,
    octet_length(payload) AS payload_bytes, n_deliveries
FROM judged_messages
WHERE status != 'well_formed'
