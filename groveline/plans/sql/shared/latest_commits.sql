SELECT group_name, topic, partition_no, next_offset AS resume_offset
FROM group_commits
QUALIFY row_number() OVER (
    PARTITION BY group_name, topic, partition_no
    ORDER BY committed_at DESC, next_offset DESC NULLS LAST
) = 1
