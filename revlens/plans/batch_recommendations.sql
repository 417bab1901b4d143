-- Every stored request answered with its ranked list under the weighted rule.
WITH firsts AS (
    SELECT product_id, loves_count, primary_category, out_of_stock, is_exclusive
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn FROM products)
    WHERE rn = 1
), lean AS (
    SELECT r.product_id, r.product_name, r.brand_name, r.price_usd, f.primary_category, r.rating,
           f.loves_count, CAST(coalesce(r.is_recommended, 0) AS INTEGER) AS is_recommended,
           lower(regexp_replace(r.skin_type, '^\s+|\s+$', '', 'g')) AS segment
    FROM reviews r LEFT JOIN firsts f ON r.product_id = f.product_id
), m AS (
    SELECT segment, product_id, product_name, brand_name, price_usd, primary_category,
           avg(rating) AS avg_rating, count(rating) AS review_count, max(loves_count) AS loves_count,
           avg(is_recommended) AS rec_rate
    FROM lean
    WHERE segment IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL AND brand_name IS NOT NULL
      AND price_usd IS NOT NULL AND primary_category IS NOT NULL
    GROUP BY ALL
), c AS (
    SELECT q.request_id, q.top_n, m.*, f.out_of_stock, f.is_exclusive
    FROM rec_requests q
    JOIN m ON m.segment = lower(q.skin_type) AND m.price_usd <= q.budget
          AND (q.category = 'All' OR m.primary_category = q.category)
          AND m.avg_rating >= q.min_rating AND m.review_count >= 3
          AND (NOT q.only_recommended OR m.rec_rate >= 0.70)
    LEFT JOIN firsts f ON f.product_id = m.product_id
    WHERE (NOT q.exclude_out_of_stock OR f.out_of_stock IS DISTINCT FROM 1)
      AND (NOT q.exclusive_only OR f.is_exclusive = 1)
), s AS (
    SELECT *, CASE WHEN max(loves_count) OVER (PARTITION BY request_id) > 0
                   THEN 0.5 * avg_rating + 0.3 * rec_rate
                        + 0.2 * loves_count / max(loves_count) OVER (PARTITION BY request_id) END AS score
    FROM c
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, product_id, product_name,
                                 brand_name, price_usd, primary_category) AS r
    FROM s
)
SELECT request_id, CAST(r AS INTEGER) AS rank, product_id, product_name, brand_name, price_usd, primary_category,
       avg_rating, review_count, loves_count, rec_rate, score
FROM ranked WHERE r <= top_n
