WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
phrases AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda start: array_to_string(words[start:start + width - 1], ' '))) AS phrase
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM worded, (SELECT DISTINCT width FROM phrases) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
