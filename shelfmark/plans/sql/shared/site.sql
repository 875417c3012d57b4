typed AS (
    SELECT *,
        list_transform(
            [nullif(front.created, ''), coalesce(nullif(front.lastmod, ''), nullif(front.updated, '')),
                nullif(front.published, '')],
            lambda written: CASE WHEN written IS NOT NULL THEN coalesce(
                CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?')
                    AND written >= '0001'
                    THEN nullif(timezone('UTC', try_cast(rtrim(written, 'Z') AS TIMESTAMP)), to_timestamp(0)) END,
                TIMESTAMPTZ '2024-04-01 00:00:00+00') END) AS dates,
        CASE WHEN front.tag <> '' THEN list_transform(string_split(front.tag, ','),
                lambda piece: regexp_replace(piece, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
            ELSE coalesce(front.tags, []) END AS raw_tags
    FROM doc_pages
),
site AS (
    SELECT file_path, front, html,
        regexp_replace(
            replace(replace(regexp_replace(regexp_replace(file_path, '\.md$', ''), '[\t-\r\x{85}\p{Z}]', '-', 'g'),
                '%', '-percent'), '?', '-q'),
            '(^|/)_index$', '\1index') AS slug,
        coalesce(front.title, regexp_replace(string_split(file_path, '/')[-1], '\.md$', '')) AS title,
        regexp_replace(coalesce(html, ''), '<[^>]*>', '', 'g') AS content,
        list_sort(list_distinct(list_transform(raw_tags, lambda tag:
            nullif(replace(regexp_replace(lower(tag), '[^\p{L}\p{M}\p{Nd} _/-]', '', 'g'), ' ', '-'), '')))) AS tags,
        coalesce(dates[1], file_created) AS created,
        coalesce(dates[2], file_modified) AS modified,
        coalesce(dates[3], TIMESTAMPTZ '2024-04-01 00:00:00+00') AS published,
        NOT coalesce(front.draft, false) AS is_published
    FROM typed
),
live AS (SELECT * FROM site WHERE is_published)
