WITH ${links}
SELECT slug, file_path, title, tags,
    coalesce((SELECT list(target_slug ORDER BY target_slug) FROM links WHERE links.file_path = live.file_path),
        []) AS links,
    content, created
FROM live
QUALIFY file_path = max(file_path) OVER (PARTITION BY slug)
