WITH stages AS (SELECT unnest(range(200, 1001, 200))::INT AS n_trees),
ranks AS (SELECT tree_id, row_number() OVER (ORDER BY tree_id) AS tree_no FROM model_trees),
staged AS (
    SELECT n_trees, y_true,
        [sum(votes[1]), sum(votes[2]), sum(votes[3]), sum(votes[4]), sum(votes[5]),
         sum(votes[6]), sum(votes[7])] AS scores
    FROM processed_leaves
    JOIN tree_leaves USING (tree_id, leaf)
    JOIN (FROM ranks JOIN stages ON tree_no <= n_trees) USING (tree_id)
    WHERE y_true BETWEEN 1 AND 7
    GROUP BY n_trees, partition_no, msg_offset, row_idx, y_true
)
SELECT n_trees, count(y_true) AS n_samples,
    count(*) FILTER (list_position(scores, list_max(scores)) = y_true) AS n_correct,
    n_correct / nullif(n_samples, 0) AS accuracy,
    avg(ln(list_sum([exp(score) FOR score IN scores])) - scores[y_true]) AS log_loss
FROM stages LEFT JOIN staged USING (n_trees)
GROUP BY n_trees
