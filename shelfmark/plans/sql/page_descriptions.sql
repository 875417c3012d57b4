WITH RECURSIVE ${site},
growing AS (
    SELECT file_path, '' AS description,
        string_split(regexp_replace(coalesce(front.description, content), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'),
            '.') AS pieces
    FROM site
    UNION ALL
    SELECT file_path, description || pieces[1] || '.', pieces[2:]
    FROM growing WHERE length(description) < 150 AND pieces[1] <> ''
)
SELECT file_path, max(description) AS description FROM growing GROUP BY file_path
