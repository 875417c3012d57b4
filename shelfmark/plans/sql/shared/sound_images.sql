sound_images AS (
    SELECT file_name, height, width, regexp_extract_all(hex(pixels), '.{6}') AS colours
    FROM product_images
    WHERE channels = 3 AND height >= 1 AND width >= 1 AND octet_length(pixels) = 3::HUGEINT * height * width
)
