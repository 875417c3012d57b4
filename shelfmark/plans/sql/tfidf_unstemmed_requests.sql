WITH texts AS (
    SELECT row_id, NULL AS request_id, concat(designation, ' ', description) AS text FROM product_features
    UNION
    SELECT NULL, request_id, concat(designation, ' ', description) FROM predict_requests
),
uses AS (
    SELECT row_id, request_id,
        unnest(regexp_extract_all(lower(regexp_replace(text, '[0-9]', ' ', 'g')), '[\p{L}\p{N}_]{2,}')) AS word
    FROM texts
),
fitted AS (
    SELECT word, ln((1 + (SELECT count(*) FROM product_features)) / (1 + count(DISTINCT row_id))) + 1 AS idf
    FROM uses WHERE row_id IS NOT NULL GROUP BY word
),
products AS (
    SELECT request_id, word, count(*) * idf AS product
    FROM uses JOIN fitted USING (word) WHERE request_id IS NOT NULL GROUP BY request_id, word, idf
)
SELECT request_id, word, product / sqrt(sum(product * product) OVER (PARTITION BY request_id)) AS weight FROM products
