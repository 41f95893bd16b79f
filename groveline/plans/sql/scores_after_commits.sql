SELECT partition_no, msg_offset, msg_key, n_samples, accuracy
FROM result_scores
LEFT JOIN (FROM latest_commits WHERE group_name = 'ml-results' AND topic = 'ml_results')
    USING (partition_no)
WHERE resume_offset IS NULL OR msg_offset >= resume_offset
