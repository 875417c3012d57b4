SELECT row_id, ordinal,
    list_transform(range(27), lambda place: (place = ordinal)::DOUBLE) AS one_hot,
    list_transform(range(27), lambda place: (place = ordinal)::DOUBLE * 0.9 + 0.1::DOUBLE / 27) AS smoothed,
    category_id
FROM product_targets JOIN categories ON category_id = prdtypecode
