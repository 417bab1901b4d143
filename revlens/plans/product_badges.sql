-- Badge text from first-listing flags and a five-star string for each weighted recommendation.
WITH recs AS (
WITH firsts AS (
    SELECT product_id, loves_count, primary_category, out_of_stock, is_exclusive
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn FROM products)
    WHERE rn = 1
), lean AS (
    SELECT r.product_id, r.product_name, r.brand_name, r.price_usd, f.primary_category, r.rating,
           f.loves_count, CAST(coalesce(r.is_recommended, 0) AS INTEGER) AS is_recommended, r.skin_type
    FROM reviews r LEFT JOIN firsts f ON r.product_id = f.product_id
), m AS (
    SELECT product_id, product_name, brand_name, price_usd, primary_category,
           avg(rating) AS avg_rating, count(rating) AS review_count, max(loves_count) AS loves_count,
           avg(is_recommended) AS rec_rate
    FROM lean
    WHERE lower(regexp_replace(skin_type, '^\s+|\s+$', '', 'g')) = 'dry' AND price_usd <= 50
      AND product_id IS NOT NULL AND product_name IS NOT NULL AND brand_name IS NOT NULL
      AND price_usd IS NOT NULL AND primary_category IS NOT NULL
    GROUP BY ALL
), c AS (
    SELECT m.*, f.out_of_stock, f.is_exclusive
    FROM m LEFT JOIN firsts f ON m.product_id = f.product_id
    WHERE m.avg_rating >= 3.5 AND m.review_count >= 3 AND f.out_of_stock IS DISTINCT FROM 1
), s AS (
    SELECT *, CASE WHEN max(loves_count) OVER () > 0
                   THEN 0.5 * avg_rating + 0.3 * rec_rate + 0.2 * loves_count / max(loves_count) OVER () END AS score
    FROM c
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, product_id, product_name, brand_name, price_usd,
                               primary_category) AS INTEGER) AS rank,
       product_id, product_name, brand_name, price_usd, primary_category, avg_rating, review_count,
       loves_count, rec_rate, out_of_stock, is_exclusive, score
FROM s
ORDER BY rank
LIMIT 8
), firsts AS (
    SELECT product_id, limited_edition, new, is_exclusive, online_only
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn FROM products) WHERE rn = 1
)
SELECT r.product_id, r.price_usd,
       array_to_string(list_filter([CASE WHEN f.limited_edition = 1 THEN 'Limited Edition' END,
                                    CASE WHEN f.new = 1 THEN 'New' END,
                                    CASE WHEN f.is_exclusive = 1 THEN 'Exclusive' END,
                                    CASE WHEN f.online_only = 1 THEN 'Online Only' END], lambda x: x IS NOT NULL), ', ') AS badges,
       repeat('★', CAST(round_even(r.avg_rating, 0) AS INTEGER)) || repeat('☆', 5 - CAST(round_even(r.avg_rating, 0) AS INTEGER)) AS stars
FROM recs r LEFT JOIN firsts f ON r.product_id = f.product_id
