SELECT topic, partition_no, msg_key, sum(n_deliveries)::BIGINT AS n_deliveries,
    count(*) AS n_messages, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, partition_no) AS partition_share
FROM topic_messages
GROUP BY topic, partition_no, msg_key
