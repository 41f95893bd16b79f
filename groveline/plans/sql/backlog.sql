WITH assignments AS (
    SELECT group_name, topic, partition_no FROM group_commits
    UNION
    SELECT group_name, topic, m.partition_no FROM latest_commits JOIN topic_messages m USING (topic)
)
SELECT group_name, topic, partition_no, resume_offset,
    count(msg_offset) FILTER (resume_offset IS NULL OR msg_offset >= resume_offset) AS n_pending,
    min(sent_at) FILTER (resume_offset IS NULL OR msg_offset >= resume_offset) AS oldest_pending_at
FROM assignments
LEFT JOIN latest_commits USING (group_name, topic, partition_no)
LEFT JOIN topic_messages USING (topic, partition_no)
GROUP BY ALL
