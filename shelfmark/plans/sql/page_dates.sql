WITH ${site}
SELECT file_path, created, modified, published FROM site
