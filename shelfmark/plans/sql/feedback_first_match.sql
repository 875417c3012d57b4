WITH ${stored}
SELECT product_id, model_version, feedback_id, real_category_id, pred_category_id, count(*) OVER pair AS n_rows
FROM stored_feedback
WINDOW pair AS (PARTITION BY product_id, model_version)
QUALIFY feedback_id = min(feedback_id) OVER pair
