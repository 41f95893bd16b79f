SELECT file_name, line_no,
    list(if(isfinite(number), number, NULL) ORDER BY position)[:54] AS features,
    max(number) FILTER (name = 'Cover_Type')::BIGINT AS cover_type
FROM csv_cells
JOIN csv_headers USING (file_name, width, column_no)
JOIN expected_columns USING (name)
WHERE line_no != 1
GROUP BY file_name, line_no
HAVING count(*) = 55 AND count(DISTINCT name) = 55 AND bool_and(
    is_missing OR (
        number IS NOT NULL AND (name != 'Cover_Type' OR (abs(number) < 1e9 AND number % 1 = 0))
    )
)
