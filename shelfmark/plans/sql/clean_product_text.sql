SELECT row_id, concat(designation, ' ', description) AS combined,
    regexp_replace(combined, '[\t-\r\x1c-\x1f\x{85}\p{Z}]?[0-9]+[\t-\r\x1c-\x1f\x{85}\p{Z}]?', ' ', 'g') AS cleaned
FROM product_features
