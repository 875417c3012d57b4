${bodies},
good_posts AS (
    SELECT call_id, sent_at, ids[1] AS product_id, version AS model_version,
        ids[2] AS real_category_id, ids[3] AS pred_category_id
    FROM bodies
    WHERE operation = 'create_feedback' AND list_count(ids) = 3 AND version IS NOT NULL
)
