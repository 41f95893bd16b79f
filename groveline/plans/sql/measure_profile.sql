SELECT feature,
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM feature_names LEFT JOIN cell_values USING (feature_no, feature)
WHERE feature_no < 10
GROUP BY ALL
