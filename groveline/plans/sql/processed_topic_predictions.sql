SELECT partition_no, msg_offset, msg_key,
    list(list_position(scores, list_max(scores))::BIGINT ORDER BY row_idx) AS y_pred,
    list(y_true ORDER BY row_idx) AS y_true
FROM (
    SELECT partition_no, msg_offset, row_idx, msg_key, y_true,
        [sum(votes[1]), sum(votes[2]), sum(votes[3]), sum(votes[4]), sum(votes[5]),
         sum(votes[6]), sum(votes[7])] AS scores
    FROM processed_leaves JOIN tree_leaves USING (tree_id, leaf)
    GROUP BY ALL
)
GROUP BY ALL
