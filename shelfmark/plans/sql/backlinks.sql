WITH ${links}
SELECT slug, count(file_path) AS n_backlinks,
    coalesce(list(file_path ORDER BY file_path) FILTER (file_path IS NOT NULL), []) AS source_paths
FROM (SELECT DISTINCT slug FROM live) LEFT JOIN links ON target_slug = slug
GROUP BY slug
