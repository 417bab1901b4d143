-- Rows of the even-numbered review shards, with the wanted review columns.
SELECT source_file, row_index, author_id, rating, is_recommended, helpfulness, total_feedback_count,
       total_neg_feedback_count, total_pos_feedback_count, submission_time, review_text, skin_tone, eye_color,
       skin_type, hair_color, product_id, product_name, brand_name, price_usd
FROM reviews
WHERE CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) % 2 = 0
