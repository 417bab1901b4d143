-- Joined review rows (every listing) with at most 11 nulls among their 35 columns.
WITH joined AS (
    SELECT r.author_id, r.rating, r.is_recommended, r.helpfulness, r.total_feedback_count, r.total_neg_feedback_count, r.total_pos_feedback_count, r.submission_time, r.review_text, r.review_title, r.skin_tone, r.eye_color, r.skin_type, r.hair_color, r.product_id, r.product_name, r.brand_name, r.price_usd,
           p.brand_id, p.loves_count, p.reviews, p.size, p.variation_type, p.variation_value, p.ingredients, p.limited_edition, p.new, p.online_only, p.out_of_stock, p.is_exclusive, p.highlights, p.primary_category, p.secondary_category, p.tertiary_category, p.child_count
    FROM reviews r LEFT JOIN products p ON r.product_id = p.product_id
), kept AS (
    SELECT *, CAST(author_id IS NULL AS INTEGER) + CAST(rating IS NULL AS INTEGER) + CAST(is_recommended IS NULL AS INTEGER)
        + CAST(helpfulness IS NULL AS INTEGER) + CAST(total_feedback_count IS NULL AS INTEGER)
        + CAST(total_neg_feedback_count IS NULL AS INTEGER)
        + CAST(total_pos_feedback_count IS NULL AS INTEGER) + CAST(submission_time IS NULL AS INTEGER)
        + CAST(review_text IS NULL AS INTEGER) + CAST(review_title IS NULL AS INTEGER)
        + CAST(skin_tone IS NULL AS INTEGER) + CAST(eye_color IS NULL AS INTEGER)
        + CAST(skin_type IS NULL AS INTEGER) + CAST(hair_color IS NULL AS INTEGER)
        + CAST(product_id IS NULL AS INTEGER) + CAST(product_name IS NULL AS INTEGER)
        + CAST(brand_name IS NULL AS INTEGER) + CAST(price_usd IS NULL AS INTEGER)
        + CAST(brand_id IS NULL AS INTEGER) + CAST(loves_count IS NULL AS INTEGER)
        + CAST(reviews IS NULL AS INTEGER) + CAST(size IS NULL AS INTEGER)
        + CAST(variation_type IS NULL AS INTEGER) + CAST(variation_value IS NULL AS INTEGER)
        + CAST(ingredients IS NULL AS INTEGER) + CAST(limited_edition IS NULL AS INTEGER)
        + CAST(new IS NULL AS INTEGER) + CAST(online_only IS NULL AS INTEGER)
        + CAST(out_of_stock IS NULL AS INTEGER) + CAST(is_exclusive IS NULL AS INTEGER)
        + CAST(highlights IS NULL AS INTEGER) + CAST(primary_category IS NULL AS INTEGER)
        + CAST(secondary_category IS NULL AS INTEGER) + CAST(tertiary_category IS NULL AS INTEGER)
        + CAST(child_count IS NULL AS INTEGER) AS n_nulls
    FROM joined
)
SELECT author_id, product_id, rating, submission_time, loves_count, CAST(n_nulls AS INTEGER) AS n_nulls
FROM kept WHERE n_nulls <= 11
