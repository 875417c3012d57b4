WITH ${bodies},
well_formed AS (
    FROM bodies SEMI JOIN api_users USING (user_id)
    WHERE operation = 'update_user' AND json_exists(body, '$.email') = (address IS NOT NULL)
        AND coalesce(json_type(body, '$.is_active'), 'NULL') IN ('BOOLEAN', 'NULL')
        AND coalesce(json_type(body, '$.is_admin'), 'BOOLEAN') = 'BOOLEAN'
),
updates AS (
    SELECT user_id, count(*) AS n_updates,
        arg_max(address, call_id) FILTER (address IS NOT NULL) AS new_email,
        arg_max(body, call_id) FILTER (json_exists(body, '$.is_active')) AS sets_active,
        arg_max(body, call_id) FILTER (json_exists(body, '$.is_admin')) AS sets_admin
    FROM well_formed AS call
    WHERE NOT EXISTS (FROM api_users WHERE email = call.address AND api_users.user_id <> call.user_id)
        AND NOT EXISTS (FROM well_formed AS earlier
            WHERE earlier.address = call.address AND earlier.user_id <> call.user_id AND earlier.call_id < call.call_id)
    GROUP BY user_id
)
SELECT user_id, coalesce(new_email, email) AS email,
    if(sets_active IS NULL, is_active, json_extract_string(sets_active, '$.is_active') = 'true') AS is_active,
    if(sets_admin IS NULL, is_admin, json_extract_string(sets_admin, '$.is_admin') = 'true') AS is_admin,
    coalesce(n_updates, 0) AS n_updates
FROM api_users LEFT JOIN updates USING (user_id)
