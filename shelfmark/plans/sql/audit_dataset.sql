WITH ${sound_images},
listings AS (
    SELECT *, 'image_' || imageid || '_product_' || productid || '.jpg' AS file_name FROM product_features
)
SELECT 'no_target' AS problem, row_id::VARCHAR AS subject FROM listings ANTI JOIN product_targets USING (row_id)
UNION ALL
SELECT 'no_features', row_id::VARCHAR FROM product_targets ANTI JOIN listings USING (row_id)
UNION ALL
SELECT 'bad_code', row_id::VARCHAR FROM product_targets ANTI JOIN categories ON category_id = prdtypecode
UNION ALL
SELECT 'no_image', row_id::VARCHAR FROM listings ANTI JOIN product_images USING (file_name)
UNION ALL
SELECT 'bad_image', row_id::VARCHAR
FROM listings SEMI JOIN product_images USING (file_name) ANTI JOIN sound_images USING (file_name)
UNION ALL
SELECT 'relisted', row_id::VARCHAR FROM listings AS later
WHERE EXISTS (FROM listings WHERE listings.productid = later.productid AND listings.row_id < later.row_id)
UNION ALL
SELECT 'stray_image', file_name FROM product_images ANTI JOIN listings USING (file_name)
