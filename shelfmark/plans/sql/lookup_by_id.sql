WITH named AS (
    SELECT 'user' AS kind, user_id AS record_id, count(DISTINCT call_id) AS n_calls FROM api_calls GROUP BY ALL
    UNION ALL
    SELECT 'feedback', feedback_id, count(DISTINCT call_id) FROM api_calls GROUP BY ALL
)
SELECT kind, record_id, n_calls, coalesce(user_id, feedback_id) IS NOT NULL AS is_found, email, is_active, is_admin,
    product_id, model_version, real_category_id, pred_category_id
FROM named
LEFT JOIN api_users ON user_id = CASE WHEN kind = 'user' THEN record_id END
LEFT JOIN prediction_feedback ON feedback_id = CASE WHEN kind = 'feedback' THEN record_id END
WHERE record_id IS NOT NULL
