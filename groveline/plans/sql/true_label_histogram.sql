SELECT y_true, class_name, count(*) AS n_samples
FROM result_samples LEFT JOIN cover_classes ON cover_type = y_true
GROUP BY ALL
