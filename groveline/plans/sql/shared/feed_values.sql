SELECT row_id, producer_id, cover_type, feature_no, feature,
    if(isfinite(stored), stored, NULL) AS value
FROM feed_rows
UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (row_id, producer_id, cover_type))))
JOIN feature_names USING (feature)
