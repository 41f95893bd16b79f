SELECT msg_key, class AS cover_type,
    count(*) FILTER (y_true = class) AS n_true, count(*) FILTER (y_pred = class) AS n_pred,
    n_true / count(*) AS true_share, n_pred / count(*) AS pred_share,
    (SELECT avg((c.cover_type = class)::INT) FROM cover_cells c WHERE c.cover_type BETWEEN 1 AND 7)
        AS training_share
FROM (SELECT *, unnest(range(1, 8)) AS class FROM result_samples)
GROUP BY msg_key, class
