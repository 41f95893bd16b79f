WITH labelled AS (SELECT * FROM scored_feed WHERE y_true IS NOT NULL),
counts AS (
    SELECT label,
        (SELECT count(*) FROM labelled WHERE y_true = label) AS support,
        (SELECT count(*) FROM labelled WHERE y_pred = label) AS predicted,
        (SELECT count(*) FROM labelled WHERE y_true = label AND y_pred = label) AS hits
    FROM (SELECT y_true AS label FROM labelled UNION SELECT y_pred FROM labelled)
),
scores AS (
    SELECT *, if(predicted = 0, 0, hits / predicted) AS p, if(support = 0, 0, hits / support) AS r,
        2 * hits / (predicted + support) AS f, support / sum(support) OVER () AS weight
    FROM counts
)
SELECT * REPLACE (support::BIGINT AS support)
FROM (
    SELECT label::VARCHAR AS row_name, p AS precision_score, r AS recall_score, f AS f1_score, support
    FROM scores
    UNION ALL
    SELECT 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support) FROM scores
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM scores
    UNION ALL
    SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support) FROM scores
)
WHERE support IS NOT NULL
