${valid_scores},
score_values AS (
    SELECT score_id, model_version, row_id,
        unnest(probabilities)::DOUBLE AS probability, generate_subscripts(probabilities, 1) - 1 AS ordinal
    FROM valid_scores
),
ranked AS (
    SELECT *, round_even(probability * 10000, 0) / 100 AS percentage,
        row_number() OVER (PARTITION BY score_id ORDER BY percentage DESC, ordinal) AS rank_no,
        row_number() OVER (PARTITION BY score_id ORDER BY probability DESC, ordinal) = 1 AS is_best
    FROM score_values JOIN categories USING (ordinal)
)
