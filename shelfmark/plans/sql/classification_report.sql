WITH ${cases},
codes AS (SELECT DISTINCT model_version, unnest([real_category_id, pred_category_id]) AS code FROM cases),
measures AS (
    SELECT model_version, code,
        count(*) FILTER (real_category_id = code) AS support,
        count(*) FILTER (real_category_id = code AND pred_category_id = code) AS hits,
        hits / greatest(count(*) FILTER (pred_category_id = code), 1) AS p,
        hits / greatest(support, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM codes JOIN cases USING (model_version)
    GROUP BY model_version, code
)
SELECT model_version, code::VARCHAR AS report_line, p AS "precision", r AS recall, f1, support FROM measures
UNION ALL
SELECT model_version, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM measures GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM measures GROUP BY model_version
UNION ALL
SELECT model_version, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM measures GROUP BY model_version
