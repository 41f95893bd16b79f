SELECT partition_no, msg_offset, row_idx, msg_key, y_true,
    list((value - mean_value) / scale_value ORDER BY feature_no) AS vector
FROM raw_values JOIN fitted_scaler USING (feature_no)
GROUP BY ALL
