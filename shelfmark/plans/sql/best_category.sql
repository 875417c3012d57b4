WITH ${ranked}
SELECT model_version, row_id, score_id, category_id AS pred_category_id, probability
FROM ranked
WHERE is_best
QUALIFY score_id = max(score_id) OVER (PARTITION BY model_version, row_id)
