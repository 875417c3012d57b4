WITH ${trimmed},
margins AS (
    SELECT *, greatest(new_width - new_height, 0) // 2 AS above, greatest(new_height - new_width, 0) // 2 AS beside
    FROM trimmed
)
SELECT file_name, above + beside AS padding,
    margins.new_height + 2 * above AS new_height, margins.new_width + 2 * beside AS new_width,
    sha256(unhex(
        repeat('FFFFFF', above * margins.new_width)
        || array_to_string(list_transform(lines,
            lambda line: repeat('FFFFFF', beside) || line || repeat('FFFFFF', beside)), '')
        || repeat('FFFFFF', above * margins.new_width))) AS pixels_sha256
FROM margins
