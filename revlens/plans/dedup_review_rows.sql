-- One row per distinct review content (shard name and index set aside) with its number of copies.
SELECT author_id, rating, is_recommended, helpfulness, total_feedback_count, total_neg_feedback_count,
       total_pos_feedback_count, submission_time, review_text, review_title, skin_tone, eye_color, skin_type,
       hair_color, product_id, product_name, brand_name, price_usd, count(*) AS n_copies
FROM reviews
GROUP BY ALL
