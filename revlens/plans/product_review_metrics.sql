-- Per product group of the interactive table (first listing attached): rating mean and count, loves, rate, rows.
WITH firsts AS (
    SELECT product_id, loves_count, primary_category
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn FROM products)
    WHERE rn = 1
), lean AS (
    SELECT r.product_id, r.product_name, r.brand_name, r.price_usd, f.primary_category, r.rating,
           f.loves_count, CAST(coalesce(r.is_recommended, 0) AS INTEGER) AS is_recommended
    FROM reviews r LEFT JOIN firsts f ON r.product_id = f.product_id
)
SELECT product_id, product_name, brand_name, price_usd, primary_category,
       avg(rating) AS avg_rating, count(rating) AS review_count, max(loves_count) AS loves_count,
       avg(is_recommended) AS rec_rate, count(*) AS n_rows
FROM lean
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND brand_name IS NOT NULL
  AND price_usd IS NOT NULL AND primary_category IS NOT NULL
GROUP BY product_id, product_name, brand_name, price_usd, primary_category
