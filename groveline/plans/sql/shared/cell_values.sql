SELECT row_id, cover_type, feature_no, feature, if(isfinite(stored), stored, NULL) AS value
FROM cover_cells
UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (row_id, cover_type))))
JOIN feature_names USING (feature)
