WITH ${posts},
${stored}
SELECT product_id, model_version, call_id, real_category_id, pred_category_id
FROM good_posts ANTI JOIN stored_feedback USING (product_id, model_version)
QUALIFY call_id = min(call_id) OVER (PARTITION BY product_id, model_version)
