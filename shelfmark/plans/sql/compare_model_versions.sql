WITH ${cases},
latest AS (
    SELECT *, real_category_id = pred_category_id AS is_right FROM cases
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_version, row_id)
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_shared,
    count(*) FILTER (a.pred_category_id = b.pred_category_id) AS n_agree,
    count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b,
    (n_only_b - n_only_a) / n_shared AS accuracy_gain
FROM latest AS a JOIN latest AS b ON a.row_id = b.row_id AND a.model_version < b.model_version
GROUP BY version_a, version_b
