WITH ${site},
own AS (SELECT file_path, created, string_split(unnest(tags), '/') AS parts FROM live),
under AS (
    SELECT DISTINCT file_path, created, array_to_string(parts[1:depth], '/') AS tag
    FROM (SELECT *, generate_subscripts(parts, 1) AS depth FROM own)
)
SELECT tag, count(*) AS n_pages, list(file_path ORDER BY created DESC, file_path)[1:10] AS newest_paths
FROM under WHERE tag <> '' GROUP BY tag
