valid_scores AS (
    SELECT * FROM model_scores
    WHERE len(probabilities) = 27 AND len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) = 27
)
