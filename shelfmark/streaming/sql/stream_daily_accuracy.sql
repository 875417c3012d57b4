WITH ${posts}
SELECT timezone('UTC', sent_at)::DATE AS sent_day, model_version, count(*) AS n_posts,
    count(*) FILTER (real_category_id = pred_category_id) AS n_correct, n_correct / n_posts AS accuracy
FROM good_posts
GROUP BY sent_day, model_version
