SELECT tree_id, leaf, leaf_values[7 * leaf + 1 : 7 * leaf + 7] AS votes
FROM (SELECT *, unnest(range(64)) AS leaf FROM model_trees)
