WITH ${sound_images},
gray AS (
    SELECT *, list_transform(colours, lambda colour: (19595 * ('0x' || colour[1:2])::INT
        + 38470 * ('0x' || colour[3:4])::INT + 7471 * ('0x' || colour[5:6])::INT + 32768) // 65536) AS levels
    FROM sound_images
)
SELECT file_name, height, width, list_sum(levels)::BIGINT AS gray_sum,
    sha256(unhex(array_to_string(list_transform(levels, lambda level: printf('%02x', level)), ''))) AS pixels_sha256
FROM gray
