WITH RECURSIVE ${site},
walks AS (
    SELECT file_path, []::VARCHAR[] AS kept,
        string_split(file_path, '/')[:-2] || string_split(regexp_replace(alias, '/$', '/index'), '/') AS ahead
    FROM (SELECT file_path, unnest(front.aliases) AS alias FROM live) WHERE alias IS NOT NULL
    UNION ALL
    SELECT file_path,
        CASE WHEN ahead[1] IN ('', '.') THEN kept
            WHEN ahead[1] = '..' AND kept[-1] <> '..' THEN kept[:-2]
            ELSE list_append(kept, ahead[1]) END,
        ahead[2:]
    FROM walks WHERE len(ahead) > 0
),
claims AS (
    SELECT file_path, coalesce(array_to_string(kept, '/'), '') AS address FROM walks WHERE len(ahead) = 0
    UNION
    SELECT file_path, regexp_replace(front.permalink, '/$', '/index') FROM live WHERE front.permalink IS NOT NULL
)
SELECT file_path, address, slug AS target_slug, count(*) OVER (PARTITION BY address) AS n_claims
FROM claims JOIN live USING (file_path)
