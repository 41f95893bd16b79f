WITH sizes AS (
    SELECT cover_type, count(*) AS n_rows, sum(count(*)) OVER () AS total, total * 4 // 5 AS places
    FROM cover_cells
    WHERE cover_type BETWEEN 1 AND 7
    GROUP BY cover_type
),
first_cut AS (
    SELECT cover_type, n_rows, total - places AS held, held // 2 AS half,
        n_rows * places // total + (
            row_number() OVER (ORDER BY n_rows * places % total DESC, cover_type)
                <= places - sum(n_rows * places // total) OVER ()
        )::INT AS n_train
    FROM sizes
)
SELECT cover_type, n_rows, n_train::BIGINT AS n_train,
    (n_held * half // held + (
        row_number() OVER (ORDER BY n_held * half % held DESC, cover_type)
            <= half - sum(n_held * half // held) OVER ()
    )::INT)::BIGINT AS n_test_1,
    (n_held - n_test_1)::BIGINT AS n_test_2
FROM (SELECT *, n_rows - n_train AS n_held FROM first_cut)
