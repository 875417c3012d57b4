WITH ${links},
edges AS (
    SELECT source_slug AS source, target_slug AS target FROM links WHERE is_valid
    UNION
    SELECT slug, 'tags/' || unnest(tags) FROM live
),
nodes AS (SELECT slug AS node FROM live UNION SELECT target FROM edges)
SELECT node, starts_with(node, 'tags/') AS is_tag,
    CASE WHEN is_tag THEN '#' || node[6:]
        ELSE (SELECT arg_max(title, file_path) FROM live WHERE slug = node) END AS label,
    (SELECT count(*) FROM edges WHERE source = node) AS n_out,
    (SELECT count(*) FROM edges WHERE target = node) AS n_in,
    (SELECT count(*) FROM edges WHERE source = node OR target = node) AS n_links
FROM nodes
