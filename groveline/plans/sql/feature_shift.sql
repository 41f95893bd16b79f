SELECT msg_key, feature_no, feature, count(value) AS n_values, count(*) - n_values AS n_missing,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM feature_names
JOIN (
    SELECT msg_key, unnest(range(54)) AS feature_no, unnest(vector) AS value FROM processed_samples
) USING (feature_no)
GROUP BY msg_key, feature_no, feature
