WITH ${site},
folders AS (SELECT regexp_replace(slug, '/[^/]*$', '') AS folder FROM live WHERE contains(slug, '/')),
places AS (SELECT *, regexp_replace(slug, '/index$', '') AS place FROM live)
SELECT file_path, regexp_replace(place, '/[^/]*$', '') AS folder, slug, title, place <> slug AS is_folder,
    count(*) OVER (PARTITION BY folder) AS n_children
FROM places
WHERE contains(place, '/') AND folder <> 'tags' AND folder IN (FROM folders)
