SELECT file_name, column_no, if(name = '', 'Unnamed: ' || column_no, name) AS column_name,
    CASE column_name WHEN 'Cover_Type' THEN 'label' WHEN 'Unnamed: 0' THEN 'index' ELSE 'feature' END
        AS column_role,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(is_missing OR number IS NOT NULL) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_cells, count(*) FILTER (is_missing) AS n_missing
FROM csv_headers LEFT JOIN (FROM csv_cells WHERE line_no != 1) USING (file_name, width, column_no)
GROUP BY file_name, column_no, name
