WITH ${stored}
SELECT model_version, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
    count(*) FILTER (real_category_id = pred_category_id) AS n_correct, n_correct / n_rows AS accuracy,
    count(*) FILTER (reals.ordinal IS NULL OR predictions.ordinal IS NULL) AS n_unknown_code
FROM stored_feedback
LEFT JOIN categories AS reals ON reals.category_id = real_category_id
LEFT JOIN categories AS predictions ON predictions.category_id = pred_category_id
GROUP BY model_version
