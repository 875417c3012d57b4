WITH inputs AS (
    SELECT file_name, unnest([1.0::FLOAT] || backbone)::DOUBLE AS value, unnest(range(-1, 64)) AS input_index
    FROM product_images
    WHERE len(backbone) = 64 AND len(list_filter(backbone, lambda value: isfinite(value))) = 64
),
layer AS (
    SELECT input_index, unnest(weights)::DOUBLE AS weight, generate_subscripts(weights, 1) AS unit
    FROM model_weights WHERE layer = 'image_output'
),
logits AS (SELECT file_name, unit, sum(value * weight) AS logit
    FROM inputs JOIN layer USING (input_index) GROUP BY ALL),
powers AS (SELECT *, exp(logit - max(logit) OVER (PARTITION BY file_name)) AS power FROM logits),
shares AS (SELECT *, power / sum(power) OVER (PARTITION BY file_name) AS share FROM powers),
scored AS (SELECT file_name, list(round_even(share * 10000, 0) / 100 ORDER BY unit) AS percents
    FROM shares GROUP BY ALL)
SELECT file_name, percents FROM product_images LEFT JOIN scored USING (file_name)
