SELECT topic, partition_no, stop_offset, max(status) FILTER (msg_offset = stop_offset) AS reason,
    count(*) FILTER (passes) AS n_passed,
    coalesce(sum(len(labels)) FILTER (passes), 0)::BIGINT AS n_samples,
    count(*) FILTER (msg_offset >= stop_offset) AS n_blocked
FROM (
    SELECT *,
        min(msg_offset) FILTER (status IN ('undecodable', 'misshapen'))
            OVER (PARTITION BY topic, partition_no) AS stop_offset,
        status = 'well_formed' AND (stop_offset IS NULL OR msg_offset < stop_offset) AS passes
    FROM judged_messages
    WHERE topic != 'ml_results'
)
GROUP BY ALL
