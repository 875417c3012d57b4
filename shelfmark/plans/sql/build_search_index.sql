WITH ${site},
words AS (SELECT DISTINCT unnest(regexp_extract_all(lower(title), '\p{L}+')) AS search_text FROM live),
tagged AS (SELECT file_path, unnest(tags) AS tag FROM live),
lowered AS (SELECT file_path, lower(title) AS title, lower(content) AS content FROM live),
hits AS (
    SELECT search_text, file_path, contains(title, search_text) AS in_title,
        contains(content, search_text) AS in_content, false AS in_tags
    FROM words JOIN lowered ON contains(title, search_text) OR contains(content, search_text)
    UNION
    SELECT '#' || wanted.tag, file_path, false, false, true
    FROM (SELECT DISTINCT tag FROM tagged) AS wanted JOIN tagged ON contains(tagged.tag, wanted.tag)
),
counted AS (
    SELECT search_text, count(*) FILTER (in_title) AS n_title, count(*) FILTER (in_content) AS n_content,
        count(*) AS n_pages,
        coalesce(min(file_path, 5) FILTER (in_title OR in_tags), []) AS firsts,
        coalesce(min(file_path, 5) FILTER (in_content), []) AS by_content
    FROM hits GROUP BY search_text
)
SELECT search_text, n_title, n_content, n_pages,
    firsts || list_filter(by_content, lambda path: NOT list_contains(firsts, path)) AS result_paths
FROM counted
