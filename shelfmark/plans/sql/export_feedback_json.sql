WITH ${stored}
SELECT *,
    json_object('id', feedback_id, 'product_id', product_id, 'model_version', model_version,
        'real_category_id', real_category_id, 'pred_category_id', pred_category_id)::VARCHAR AS json_text
FROM stored_feedback
