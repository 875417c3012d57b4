WITH texts AS (
    SELECT row_id, lower(regexp_replace(concat(designation, ' ', description), '[0-9]', ' ', 'g')) AS text
    FROM product_features
)
SELECT row_id, word, count(*) AS n_uses
FROM (SELECT row_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS word FROM texts)
GROUP BY row_id, word
