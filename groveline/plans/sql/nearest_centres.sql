WITH centres AS (
    SELECT cover_type AS class, feature_no,
        avg(coalesce((value - mean_value) / scale_value, 0)) AS centre
    FROM cell_values JOIN fitted_scaler USING (feature_no)
    WHERE cover_type BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT row_id, cover_type AS y_true, class AS y_pred,
    sqrt(sum((coalesce((value - mean_value) / scale_value, 0) - centre) ** 2)) AS centre_distance
FROM feed_values JOIN fitted_scaler USING (feature_no) LEFT JOIN centres USING (feature_no)
GROUP BY row_id, cover_type, class
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY centre_distance, class) = 1
