WITH ${site}
SELECT file_path, slug, title, is_published AS passes_draft_rule,
    coalesce(front.publish, false) AS passes_explicit_rule,
    count(*) OVER (PARTITION BY slug) AS n_same_slug
FROM site
