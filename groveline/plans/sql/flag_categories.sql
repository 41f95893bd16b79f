SELECT flag_group, category, cover_type, count(*) AS n_rows
FROM (
    SELECT row_id, cover_type, split_part(feature, '_', 1) AS flag_group, CASE
        WHEN bool_or(value IS NULL OR value NOT IN (0, 1)) THEN 'invalid'
        WHEN sum(value) = 0 THEN 'none'
        WHEN sum(value) > 1 THEN 'several'
        ELSE arg_max(feature, value)
    END AS category
    FROM cell_values
    WHERE feature_no >= 10
    GROUP BY ALL
)
GROUP BY ALL
