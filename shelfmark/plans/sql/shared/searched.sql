WITH ${site},
tried AS (SELECT *, unnest(['image', 'modèle']) AS search_text FROM live),
hits AS (
    SELECT search_text, file_path, title, 'title' AS matched_in FROM tried WHERE contains(lower(title), search_text)
    UNION ALL
    SELECT search_text, file_path, title, 'content' FROM tried WHERE contains(lower(content), search_text)
    UNION ALL
    SELECT '#guide', file_path, title, 'tags' FROM live WHERE contains(array_to_string(tags, ' '), 'guide')
),
firsts AS (FROM hits QUALIFY row_number() OVER (PARTITION BY search_text, matched_in ORDER BY file_path) <= 5),
taken AS (FROM firsts QUALIFY matched_in = max(matched_in) OVER (PARTITION BY search_text, file_path))
SELECT search_text, row_number() OVER (PARTITION BY search_text ORDER BY matched_in DESC, file_path)::INT AS rank_no,
    file_path, title, matched_in
FROM taken
