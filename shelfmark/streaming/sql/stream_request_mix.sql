SELECT timezone('UTC', sent_at)::DATE AS sent_day,
    CASE WHEN concat(designation, description) <> '' THEN if(upload IS NULL, 'text', 'fusion')
        ELSE if(upload IS NULL, 'error', 'image') END AS route,
    count(*) AS n_requests, coalesce(sum(octet_length(upload)), 0)::BIGINT AS upload_bytes
FROM (SELECT DISTINCT ON (request_id) * FROM predict_requests)
GROUP BY ALL
