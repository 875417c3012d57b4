WITH ${posts}
SELECT call_id,
    CASE WHEN body IS NULL THEN 'bad_json' WHEN product_id IS NULL THEN 'bad_field' ELSE 'ok' END AS outcome,
    product_id, model_version, real_category_id, pred_category_id
FROM objects LEFT JOIN good_posts USING (call_id)
WHERE operation = 'create_feedback'
