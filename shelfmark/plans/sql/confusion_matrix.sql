WITH ${cases},
codes AS (SELECT DISTINCT model_version, unnest([real_category_id, pred_category_id]) AS code FROM cases),
cells AS (
    SELECT model_version, real_category_id, pred_category_id, count(score_id) AS n_cases,
        greatest(sum(count(score_id)) OVER (PARTITION BY model_version, real_category_id), 1) AS n_real
    FROM codes AS reals(model_version, real_category_id)
    JOIN codes AS predictions(model_version, pred_category_id) USING (model_version)
    LEFT JOIN cases USING (model_version, real_category_id, pred_category_id)
    GROUP BY model_version, real_category_id, pred_category_id
),
divided AS (SELECT *, 100 * n_cases // n_real AS hundredths, 100 * n_cases % n_real AS remainder FROM cells)
SELECT model_version, real_category_id, pred_category_id, n_cases,
    (hundredths + (2 * remainder + hundredths % 2 > n_real)::INT)::DOUBLE / 100 AS share
FROM divided
