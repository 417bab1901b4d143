-- Pearson matrix of eight measures over the cleaned batch table, each pair on rows where both are present.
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
), k AS (SELECT * EXCLUDE (n_nulls) FROM kept WHERE n_nulls <= 11
), cleaned AS (
    SELECT DISTINCT author_id,
           rating,
           CAST(coalesce(is_recommended, 0) AS INTEGER) AS is_recommended,
           coalesce(helpfulness, (SELECT median(helpfulness) FROM k)) AS helpfulness,
           total_feedback_count,
           total_neg_feedback_count,
           total_pos_feedback_count,
           submission_time,
           coalesce(review_text, 'No Review') AS review_text,
           coalesce(review_title, 'No Title') AS review_title,
           coalesce(skin_tone, 'Unknown') AS skin_tone,
           coalesce(eye_color, 'Unknown') AS eye_color,
           coalesce(skin_type, 'Unknown') AS skin_type,
           coalesce(hair_color, 'Unknown') AS hair_color,
           product_id,
           product_name,
           brand_name,
           CASE WHEN price_usd < 0 THEN 0.0 WHEN price_usd > 500 THEN 500.0 ELSE price_usd END AS price_usd,
           brand_id,
           loves_count,
           reviews,
           coalesce(size, 'Not Specified') AS size,
           variation_type,
           variation_value,
           coalesce(ingredients, 'Not Listed') AS ingredients,
           limited_edition,
           new,
           online_only,
           out_of_stock,
           is_exclusive,
           coalesce(highlights, 'None') AS highlights,
           primary_category,
           secondary_category,
           coalesce(tertiary_category, 'Unspecified') AS tertiary_category,
           child_count
    FROM k
), full_table AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN try_strptime(submission_time, '%Y-%m-%d')
                           WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                THEN try_strptime(submission_time, '%Y-%m-%d %H:%M:%S') END AS submission_time)
    FROM cleaned
), full_reviews AS (
    SELECT *, CAST(year(submission_time) AS INTEGER) AS submission_year,
           CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment_label,
           CASE WHEN price_usd > 0 AND price_usd <= 20 THEN 'Budget (<$20)'
                WHEN price_usd > 20 AND price_usd <= 50 THEN 'Mid-Range ($20-50)'
                WHEN price_usd > 50 AND price_usd <= 100 THEN 'Premium ($50-100)'
                WHEN price_usd > 100 AND price_usd <= 500 THEN 'Luxury (>$100)' END AS price_tier
    FROM full_table
), measures AS (
    SELECT [CAST(rating AS DOUBLE), CAST(price_usd AS DOUBLE), CAST(loves_count AS DOUBLE),
            CAST(helpfulness AS DOUBLE), CAST(total_feedback_count AS DOUBLE), CAST(total_pos_feedback_count AS DOUBLE),
            CAST(total_neg_feedback_count AS DOUBLE), CAST(is_recommended AS DOUBLE)] AS v
    FROM full_reviews
), names AS (
    SELECT ['rating', 'price_usd', 'loves_count', 'helpfulness',
            'total_feedback_count', 'total_pos_feedback_count', 'total_neg_feedback_count', 'is_recommended'] AS name
)
SELECT name[i] AS x, name[j] AS y, regr_count(v[j], v[i]) AS n_pairs,
       CASE WHEN regr_count(v[j], v[i]) >= 2 AND regr_sxx(v[j], v[i]) > 0 AND regr_syy(v[j], v[i]) > 0
            THEN regr_sxy(v[j], v[i]) / sqrt(regr_sxx(v[j], v[i]) * regr_syy(v[j], v[i])) END AS r
FROM measures, names, range(1, 9) AS first(i), range(1, 9) AS second(j)
GROUP BY ALL
