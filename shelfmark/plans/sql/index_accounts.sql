WITH ${bodies},
named AS (
    SELECT address AS email, count(*) AS n_calls
    FROM bodies WHERE operation IN ('create_user', 'update_user') AND address IS NOT NULL GROUP BY address
)
SELECT email, n_calls, user_id IS NOT NULL AS is_found, user_id, is_active, is_admin
FROM named LEFT JOIN api_users USING (email)
