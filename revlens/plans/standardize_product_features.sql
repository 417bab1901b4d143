-- Population z-scores of rating, price and loves over catalogue rows complete in all three.
WITH c AS (SELECT * FROM products WHERE rating IS NOT NULL AND price_usd IS NOT NULL AND loves_count IS NOT NULL),
s AS (SELECT avg(rating) AS mr, stddev_pop(rating) AS sr, avg(price_usd) AS mp, stddev_pop(price_usd) AS sp,
             avg(loves_count) AS ml, stddev_pop(loves_count) AS sl FROM c)
SELECT file_row, product_id,
       CASE WHEN sr > 0 THEN (rating - mr) / sr ELSE 0.0 END AS z_rating,
       CASE WHEN sp > 0 THEN (price_usd - mp) / sp ELSE 0.0 END AS z_price,
       CASE WHEN sl > 0 THEN (loves_count - ml) / sl ELSE 0.0 END AS z_loves
FROM c, s
