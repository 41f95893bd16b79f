SELECT partition_no, msg_offset, row_idx, msg_key, y_true, tree_id,
    if(vector[split_features[1] + 1] > split_borders[1], 1, 0)
    + if(vector[split_features[2] + 1] > split_borders[2], 2, 0)
    + if(vector[split_features[3] + 1] > split_borders[3], 4, 0)
    + if(vector[split_features[4] + 1] > split_borders[4], 8, 0)
    + if(vector[split_features[5] + 1] > split_borders[5], 16, 0)
    + if(vector[split_features[6] + 1] > split_borders[6], 32, 0) AS leaf
FROM processed_samples, model_trees
