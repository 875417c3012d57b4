WITH ${stored},
kept AS (FROM stored_feedback QUALIFY feedback_id = min(feedback_id) OVER (PARTITION BY product_id, model_version)),
codes AS (SELECT DISTINCT model_version, unnest([real_category_id, pred_category_id]) AS category_id FROM kept),
measures AS (
    SELECT model_version, category_id,
        count(*) FILTER (real_category_id = category_id) AS support,
        count(*) FILTER (pred_category_id = category_id) AS n_predicted,
        count(*) FILTER (real_category_id = category_id AND pred_category_id = category_id) AS hits,
        hits / greatest(n_predicted, 1) AS p, hits / greatest(support, 1) AS r
    FROM codes JOIN kept USING (model_version)
    GROUP BY model_version, category_id
),
mistakes AS (
    SELECT model_version, real_category_id AS category_id, pred_category_id AS mistaken_for
    FROM kept
    WHERE real_category_id <> pred_category_id
    GROUP BY model_version, real_category_id, pred_category_id
    QUALIFY row_number()
        OVER (PARTITION BY model_version, real_category_id ORDER BY count(*) DESC, pred_category_id) = 1
)
SELECT model_version, category_id, category_name, support, n_predicted, p AS "precision", r AS recall,
    if(hits = 0, 0, 2 * p * r / (p + r)) AS f1, mistaken_for
FROM measures LEFT JOIN mistakes USING (model_version, category_id) LEFT JOIN categories USING (category_id)
