-- Pearson matrix of eight measures over interactive rows complete in all of them.
WITH lean_reviews AS (
WITH firsts AS (
    SELECT product_id, loves_count, reviews, limited_edition, new, online_only, out_of_stock,
           is_exclusive, primary_category, secondary_category
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn FROM products)
    WHERE rn = 1
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(submission_time, '%Y-%m-%d')
                WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(submission_time, '%Y-%m-%d %H:%M:%S') END AS submitted_at
    FROM reviews
)
SELECT r.source_file, r.row_index, r.author_id, r.rating,
       CAST(coalesce(r.is_recommended, 0) AS INTEGER) AS is_recommended,
       r.helpfulness, r.total_feedback_count, r.total_neg_feedback_count, r.total_pos_feedback_count,
       r.submission_time, r.review_text,
       coalesce(r.skin_tone, 'Unknown') AS skin_tone, coalesce(r.eye_color, 'Unknown') AS eye_color,
       coalesce(r.skin_type, 'Unknown') AS skin_type, coalesce(r.hair_color, 'Unknown') AS hair_color,
       r.product_id, r.product_name, r.brand_name, r.price_usd,
       f.loves_count, f.reviews, f.limited_edition, f.new, f.online_only, f.out_of_stock, f.is_exclusive,
       f.primary_category, f.secondary_category,
       CAST(year(r.submitted_at) AS INTEGER) AS submission_year,
       CASE WHEN r.price_usd > 0 AND r.price_usd <= 25 THEN 'Budget (<$25)'
            WHEN r.price_usd > 25 AND r.price_usd <= 50 THEN 'Mid ($25–50)'
            WHEN r.price_usd > 50 AND r.price_usd <= 100 THEN 'Premium ($50–100)'
            WHEN r.price_usd > 100 AND r.price_usd <= 500 THEN 'Luxury (>$100)' END AS price_tier,
       CASE WHEN r.rating > 0 AND r.rating <= 2 THEN 'Negative (1–2)'
            WHEN r.rating > 2 AND r.rating <= 3 THEN 'Neutral (3)'
            WHEN r.rating > 3 AND r.rating <= 5 THEN 'Positive (4–5)' END AS sentiment_label
FROM parsed r LEFT JOIN firsts f ON r.product_id = f.product_id
), complete AS (
    SELECT * FROM lean_reviews WHERE rating IS NOT NULL AND price_usd IS NOT NULL AND loves_count IS NOT NULL
      AND helpfulness IS NOT NULL AND total_feedback_count IS NOT NULL AND total_pos_feedback_count IS NOT NULL
      AND total_neg_feedback_count IS NOT NULL AND is_recommended IS NOT NULL
), measures AS (
    SELECT [CAST(rating AS DOUBLE), CAST(price_usd AS DOUBLE), CAST(loves_count AS DOUBLE),
            CAST(helpfulness AS DOUBLE), CAST(total_feedback_count AS DOUBLE), CAST(total_pos_feedback_count AS DOUBLE),
            CAST(total_neg_feedback_count AS DOUBLE), CAST(is_recommended AS DOUBLE)] AS v
    FROM complete
), names AS (
    SELECT ['rating', 'price_usd', 'loves_count', 'helpfulness',
            'total_feedback_count', 'total_pos_feedback_count', 'total_neg_feedback_count', 'is_recommended'] AS name
)
SELECT name[i] AS x, name[j] AS y, regr_count(v[j], v[i]) AS n_rows,
       CASE WHEN regr_count(v[j], v[i]) >= 2 AND regr_sxx(v[j], v[i]) > 0 AND regr_syy(v[j], v[i]) > 0
            THEN regr_sxy(v[j], v[i]) / sqrt(regr_sxx(v[j], v[i]) * regr_syy(v[j], v[i])) END AS r
FROM measures, names, range(1, 9) AS first(i), range(1, 9) AS second(j)
GROUP BY ALL
