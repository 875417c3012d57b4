WITH ${trimmed}
SELECT file_name,
    CASE WHEN whole THEN 'untouched' WHEN NOT whole THEN 'trimmed'
        WHEN file_name IN (SELECT file_name FROM sound_images) THEN 'empty' ELSE 'unusable' END AS outcome,
    first_row, first_column, new_height, new_width, sha256(unhex(array_to_string(lines, ''))) AS pixels_sha256
FROM product_images LEFT JOIN trimmed USING (file_name)
