WITH ${site}
SELECT row_number() OVER (ORDER BY created DESC, file_path)::INT AS rank_no, file_path, slug, title, created
FROM live QUALIFY rank_no <= 10
