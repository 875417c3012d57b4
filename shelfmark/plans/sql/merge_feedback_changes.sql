WITH ${bodies},
updates AS (
    SELECT feedback_id, count(*) AS n_updates,
        arg_max(version, call_id) FILTER (json_exists(body, '$.model_version')) AS new_version,
        arg_max(ids[2], call_id) FILTER (ids[2] IS NOT NULL) AS new_real,
        arg_max(ids[3], call_id) FILTER (ids[3] IS NOT NULL) AS new_predicted
    FROM bodies
    WHERE operation = 'update_feedback' AND body IS NOT NULL AND version IS NOT NULL
        AND json_exists(body, '$.real_category_id') = (ids[2] IS NOT NULL)
        AND json_exists(body, '$.pred_category_id') = (ids[3] IS NOT NULL)
    GROUP BY feedback_id
)
SELECT feedback_id, product_id, coalesce(new_version, model_version) AS model_version,
    coalesce(new_real, real_category_id) AS real_category_id,
    coalesce(new_predicted, pred_category_id) AS pred_category_id, coalesce(n_updates, 0) AS n_updates
FROM prediction_feedback
ANTI JOIN (FROM api_calls WHERE operation = 'remove_feedback') USING (feedback_id)
LEFT JOIN updates USING (feedback_id)
