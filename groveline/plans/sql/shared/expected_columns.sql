SELECT feature_no AS position, feature AS name FROM feature_names UNION ALL SELECT 54, 'Cover_Type'
