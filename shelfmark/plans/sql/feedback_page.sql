SELECT * FROM prediction_feedback WHERE model_version = '1.0' ORDER BY feedback_id LIMIT 100 OFFSET 50
