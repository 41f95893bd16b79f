SELECT *, list_position(scores, list_max(scores))::BIGINT AS y_pred
FROM (
    SELECT row_id, producer_id, y_true,
        [sum(votes[1]), sum(votes[2]), sum(votes[3]), sum(votes[4]), sum(votes[5]),
         sum(votes[6]), sum(votes[7])] AS scores
    FROM (
        SELECT row_id, producer_id, y_true, tree_id,
            if(vector[split_features[1] + 1] > split_borders[1], 1, 0)
            + if(vector[split_features[2] + 1] > split_borders[2], 2, 0)
            + if(vector[split_features[3] + 1] > split_borders[3], 4, 0)
            + if(vector[split_features[4] + 1] > split_borders[4], 8, 0)
            + if(vector[split_features[5] + 1] > split_borders[5], 16, 0)
            + if(vector[split_features[6] + 1] > split_borders[6], 32, 0) AS leaf
        FROM scaled_feed, model_trees
    ) JOIN tree_leaves USING (tree_id, leaf)
    GROUP BY ALL
)
