WITH cut AS (
    SELECT *, if(line_no = 1, ',', ', *') AS opening,
        regexp_extract_all(',' || line, opening || '((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS parts
    FROM csv_lines
    WHERE line_no = 1 OR line != ''
),
parts AS (
    SELECT file_name, line_no, len(parts) AS width,
        (generate_subscripts(parts, 1) - 1)::INT AS column_no, unnest(parts) AS part
    FROM cut
),
unquoted AS (
    SELECT *, if(
        starts_with(part, '"'),
        replace(regexp_replace(part, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'),
        part
    ) AS text
    FROM parts
)
SELECT file_name, line_no, width, column_no, if(line_no = 1, text, trim(text, ' ')) AS cell,
    cell IN ('', 'NaN') AS is_missing,
    if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), cell, NULL)::DOUBLE AS number
FROM unquoted
