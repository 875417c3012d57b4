WITH ${ranked},
tries AS (
    SELECT model_version, rank_no, unnest(range(1, 28))::INT AS k
    FROM ranked JOIN product_targets USING (row_id) WHERE category_id = prdtypecode
)
SELECT model_version, k, count(*) AS n_cases, count(*) FILTER (rank_no <= k) AS n_hits, n_hits / n_cases AS hit_rate
FROM tries GROUP BY model_version, k
