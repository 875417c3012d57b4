WITH ${cases}
SELECT model_version, count(real_category_id) AS n_cases, count(*) - n_cases AS n_skipped,
    count(*) FILTER (real_category_id = pred_category_id) AS n_correct, n_correct / nullif(n_cases, 0) AS accuracy
FROM model_scores LEFT JOIN cases USING (score_id, model_version)
GROUP BY model_version
