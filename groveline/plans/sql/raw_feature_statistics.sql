SELECT feature_no, feature, count(value) AS n_values, count(row_idx) - count(value) AS n_missing,
    avg(value) AS mean_value, stddev_pop(value) AS std_value, mean_value AS training_mean
FROM fitted_scaler LEFT JOIN raw_values USING (feature_no)
GROUP BY feature_no, feature, fitted_scaler.mean_value
