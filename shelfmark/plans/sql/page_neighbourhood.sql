WITH RECURSIVE ${links},
neighbours AS (
    SELECT DISTINCT unnest([source_slug, target_slug]) AS slug, unnest([target_slug, source_slug]) AS other
    FROM links WHERE is_valid AND source_slug <> target_slug
),
levels AS (
    SELECT DISTINCT 0 AS hops, [slug] AS slugs, [slug] AS seen FROM live WHERE slug = 'index'
    UNION ALL
    SELECT hops + 1, found, seen || found
    FROM (
        SELECT *, (SELECT list(DISTINCT other) FROM neighbours
            WHERE list_contains(slugs, slug) AND NOT list_contains(seen, other)) AS found
        FROM levels)
    WHERE found IS NOT NULL
)
SELECT slug, hops, count(other) AS n_neighbours
FROM (SELECT unnest(slugs) AS slug, hops FROM levels) LEFT JOIN neighbours USING (slug)
GROUP BY slug, hops
