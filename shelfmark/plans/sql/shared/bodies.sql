objects AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM api_calls
),
bodies AS (
    SELECT *,
        list_transform(['product_id', 'real_category_id', 'pred_category_id'], lambda name: CASE
            WHEN regexp_full_match(json_extract(body, name)::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN try_cast(json_extract_string(body, name) AS BIGINT) END) AS ids,
        CASE WHEN coalesce(json_type(body, '$.model_version'), 'NULL') IN ('VARCHAR', 'NULL')
            THEN coalesce(nullif(json_extract_string(body, '$.model_version'), ''), '1.0') END AS version,
        CASE WHEN json_type(body, '$.email') = 'VARCHAR' AND regexp_full_match(
                json_extract_string(body, '$.email'), '[^@\t-\r\x{85}\p{Z}]+@[^@\t-\r\x{85}\p{Z}]+')
            THEN json_extract_string(body, '$.email') END AS address
    FROM objects
)
