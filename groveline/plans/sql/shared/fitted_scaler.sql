SELECT feature_no, feature, count(value) AS n_values, avg(value) AS mean_value,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale_value
FROM feature_names LEFT JOIN cell_values USING (feature_no, feature)
GROUP BY ALL
