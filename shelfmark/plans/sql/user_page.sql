SELECT * FROM api_users ORDER BY user_id LIMIT 100
