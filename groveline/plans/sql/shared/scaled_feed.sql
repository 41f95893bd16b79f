SELECT row_id, producer_id, cover_type AS y_true,
    list((value - mean_value) / scale_value ORDER BY feature_no) AS vector
FROM feed_values JOIN fitted_scaler USING (feature_no)
GROUP BY ALL
