WITH ${links},
edges AS (
    SELECT source_slug AS source, target_slug AS target FROM links WHERE is_valid
    UNION
    SELECT slug, 'tags/' || unnest(tags) FROM live
),
members AS (
    SELECT slug, slug AS node FROM live
    UNION SELECT source, target FROM edges
    UNION SELECT target, source FROM edges WHERE target IN (SELECT slug FROM live)
),
inside AS (
    SELECT members.slug, count(*) AS n_edges
    FROM members JOIN edges ON source = members.node
    SEMI JOIN members AS ends ON ends.slug = members.slug AND ends.node = target
    GROUP BY ALL
)
SELECT slug, count(*) AS n_nodes, coalesce(any_value(n_edges), 0) AS n_edges
FROM members LEFT JOIN inside USING (slug) GROUP BY slug
