WITH ${ranked}
SELECT score_id, rank_no::INT AS rank_no, row_id, category_id, category_name, percentage FROM ranked WHERE rank_no <= 3
