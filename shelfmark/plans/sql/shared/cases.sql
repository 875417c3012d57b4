${ranked},
cases AS (
    SELECT score_id, model_version, row_id, prdtypecode AS real_category_id, category_id AS pred_category_id
    FROM ranked JOIN product_targets USING (row_id)
    WHERE is_best AND prdtypecode IN (SELECT category_id FROM categories)
)
