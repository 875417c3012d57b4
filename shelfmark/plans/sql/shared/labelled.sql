labelled AS (
    SELECT product_features.*, prdtypecode, ordinal,
        'image_' || imageid || '_product_' || productid || '.jpg' AS file_name
    FROM product_features
    JOIN product_targets USING (row_id)
    JOIN categories ON category_id = prdtypecode
)
