WITH ${posts},
${stored},
decided AS (
    SELECT *,
        product_id IN (SELECT product_id FROM stored_feedback WHERE model_version = '1.0')
        OR count(*) FILTER (model_version = '1.0') OVER (
            PARTITION BY product_id ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS repeats
    FROM good_posts
)
SELECT call_id, CASE WHEN repeats THEN 'duplicate' WHEN NOT repeats THEN 'created' ELSE 'invalid' END AS outcome,
    CASE WHEN NOT repeats THEN row_number() OVER (PARTITION BY repeats ORDER BY call_id)
        + (SELECT coalesce(max(feedback_id), 0) FROM prediction_feedback) END AS feedback_id,
    product_id, model_version
FROM objects LEFT JOIN decided USING (call_id)
WHERE operation = 'create_feedback'
