SELECT coalesce(category_id, prdtypecode) AS prdtypecode, ordinal, category_name, count(row_id) AS n_rows,
    count(row_id) / greatest((SELECT count(*) FROM product_targets), 1) AS share
FROM categories FULL JOIN product_targets ON category_id = prdtypecode
GROUP BY 1, 2, 3
