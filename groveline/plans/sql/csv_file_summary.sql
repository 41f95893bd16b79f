WITH wanted AS (SELECT list(name ORDER BY position) AS expected FROM expected_columns),
headers AS (SELECT file_name, list(name ORDER BY column_no) AS names FROM csv_headers GROUP BY ALL),
files AS (
    SELECT DISTINCT file_name, coalesce(names, []) AS names, (FROM wanted) AS expected
    FROM csv_lines LEFT JOIN headers USING (file_name)
),
data_lines AS (SELECT DISTINCT file_name, line_no, width FROM csv_cells WHERE line_no != 1)
SELECT file_name, list_has_any(names, ['', 'Unnamed: 0']) AS has_index,
    CASE
        WHEN [n FOR n IN names IF n NOT IN ('', 'Unnamed: 0')] = expected THEN 'exact'
        WHEN list_bool_and([len([n FOR n IN names IF n = e]) = 1 FOR e IN expected]) THEN 'complete'
        ELSE 'unusable'
    END AS header_status,
    [e FOR e IN expected IF NOT list_contains(names, e)] AS absent_columns,
    (SELECT count(*) FROM data_lines d WHERE d.file_name = files.file_name) AS n_lines,
    (SELECT count(*) FROM data_lines d WHERE d.file_name = files.file_name AND width != len(names))
        AS n_ragged,
    (SELECT count(*) FROM csv_rows r WHERE r.file_name = files.file_name) AS n_well_formed
FROM files
