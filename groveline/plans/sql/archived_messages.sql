SELECT DISTINCT partition_no, msg_offset, msg_key, sent_at, sent_at::DATE AS sent_on,
    octet_length(payload) AS payload_bytes
FROM raw_messages
