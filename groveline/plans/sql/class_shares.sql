SELECT cover_type, class_name, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM cover_cells LEFT JOIN cover_classes USING (cover_type)
WHERE cover_type IS NOT NULL
GROUP BY cover_type, class_name
ORDER BY cover_type
