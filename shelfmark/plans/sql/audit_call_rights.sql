SELECT caller_id,
    CASE WHEN email IS NULL THEN 'unknown'
        WHEN NOT coalesce(is_active, false) THEN 'inactive'
        WHEN operation <> 'create_feedback' AND NOT coalesce(is_admin, false) THEN 'not_admin'
        ELSE 'allowed' END AS verdict,
    email, count(DISTINCT call_id) AS n_calls, max(sent_at) AS last_sent_at
FROM api_calls LEFT JOIN api_users ON api_users.user_id = caller_id
GROUP BY ALL
