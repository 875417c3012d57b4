WITH ${labelled},
${trimmed},
counts AS (
    SELECT prdtypecode, count(*) AS n_rows, count(trimmed.whole) AS n_prepared,
        count(product_images.file_name) - count(trimmed.whole) AS n_failed,
        count(*) - count(product_images.file_name) AS n_missing
    FROM labelled
    LEFT JOIN product_images ON product_images.file_name = labelled.file_name
    LEFT JOIN trimmed ON trimmed.file_name = labelled.file_name
    GROUP BY prdtypecode
),
totals AS (SELECT *, sum(n_rows) OVER () AS total, sum(n_rows) OVER () * 4 // 5 AS places FROM counts),
shared_out AS (
    SELECT *, (places * n_rows // total + (
        row_number() OVER (ORDER BY places * n_rows % total DESC, prdtypecode)
            <= places - sum(places * n_rows // total) OVER ())::INT)::BIGINT AS n_train
    FROM totals
)
SELECT prdtypecode, n_rows, n_train, n_rows - n_train AS n_test, n_prepared, n_failed, n_missing FROM shared_out
