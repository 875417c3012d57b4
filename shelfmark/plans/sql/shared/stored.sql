stored_feedback AS (
    SELECT * REPLACE (if(model_version = '', '1.0', model_version) AS model_version) FROM prediction_feedback
)
