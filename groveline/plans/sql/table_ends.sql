WITH vectors AS (
    SELECT row_id, list(value ORDER BY feature_no) AS features, cover_type
    FROM cell_values
    GROUP BY ALL
)
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, features, cover_type,
    count(*) OVER () AS n_total
FROM vectors
QUALIFY row_no < 5 OR row_no >= n_total - 5
