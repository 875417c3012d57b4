WITH ${bodies},
claims AS (
    SELECT NULL AS call_id, 'admin@service.example' AS email, true AS is_admin
    UNION ALL
    SELECT call_id, address, coalesce(json_extract_string(body, '$.is_admin') = 'true', false)
    FROM bodies
    WHERE operation = 'create_user' AND address IS NOT NULL
        AND coalesce(json_type(body, '$.is_admin'), 'BOOLEAN') = 'BOOLEAN'
),
granted AS (
    FROM claims ANTI JOIN api_users USING (email)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY call_id NULLS FIRST) = 1
)
SELECT *, false AS is_new FROM api_users
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM api_users) + row_number() OVER (ORDER BY call_id NULLS FIRST),
    email, true, is_admin, true
FROM granted
