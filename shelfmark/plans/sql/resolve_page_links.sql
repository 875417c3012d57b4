WITH ${links}
SELECT * FROM links
