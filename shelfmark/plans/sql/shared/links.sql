${site},
hrefs AS (
    SELECT file_path, slug, unnest(regexp_extract_all(html, '(?i)<a\s(?:[^>]*?\s)??href\s*=\s*"([^"]*)"', 1)) AS href
    FROM live
),
decoded AS (
    SELECT file_path, slug, split_part(coalesce(array_to_string(list_transform(
        regexp_extract_all(href, '(?is)%[0-7][0-9a-f]|%[cd][0-9a-f]%[89ab][0-9a-f]'
            || '|%e[0-9a-f](%[89ab][0-9a-f]){2}|%f[0-4](%[89ab][0-9a-f]){3}|.'),
        lambda piece: if(length(piece) = 1, piece, coalesce(try(url_decode(piece)), piece))), ''), ''), '#', 1) AS path
    FROM hrefs
    WHERE NOT regexp_matches(href, '^(#|[A-Za-z][A-Za-z0-9+.-]*:)')
),
rooted AS (
    SELECT file_path, slug, coalesce(array_to_string(list_filter(
        string_split(if(path = '' OR path LIKE '%/', path || 'index', path), '/'),
        lambda segment: segment NOT IN ('', '.', '..')), '/'), '') AS path
    FROM decoded
),
addressed AS (
    SELECT file_path, slug AS source_slug,
        regexp_replace(
            replace(replace(regexp_replace(regexp_replace(path, '\.md$', ''), '[\t-\r\x{85}\p{Z}]', '-', 'g'),
                '%', '-percent'), '?', '-q'),
            '(^|/)_index$', '\1index') AS address
    FROM rooted
),
unique_names AS (
    SELECT string_split(slug, '/')[-1] AS address, min(slug) AS slug FROM site GROUP BY ALL HAVING count(*) = 1
),
links AS (
    SELECT DISTINCT file_path, coalesce(slug, address) AS target_slug, source_slug,
        coalesce(slug, address) IN (SELECT slug FROM live) AS is_valid
    FROM addressed LEFT JOIN unique_names USING (address)
)
