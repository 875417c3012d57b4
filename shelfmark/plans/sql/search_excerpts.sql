WITH ${site},
pages AS (SELECT file_path, regexp_extract_all(content, '[^\t-\r\x{85}\p{Z}]+') AS tokens FROM live),
marked AS (
    SELECT file_path, len(tokens) AS n, generate_subscripts(tokens, 1) - 1 AS place,
        starts_with(lower(unnest(tokens)), 'image')::INT AS hit
    FROM pages
),
stretches AS (
    SELECT *, sum(hit) OVER (PARTITION BY file_path) AS n_hits,
        sum(hit) OVER (PARTITION BY file_path ORDER BY place ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS density
    FROM marked
),
best AS (
    SELECT *, greatest(place - 30, 0) AS start FROM stretches
    WHERE n_hits > 0 AND place <= greatest(n - 31, 0)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY density DESC, place DESC) = 1
)
SELECT file_path, n_hits::INT AS n_hits, place::INT AS best_start,
    coalesce(array_to_string(tokens[start + 1:least(start + 60, n - 1)], ' '), '') AS excerpt
FROM best JOIN pages USING (file_path)
