-- One catalogue row per product: the listing with the lowest file_row, and the number of listings.
SELECT product_id, file_row, product_name, brand_name, loves_count, rating, price_usd, out_of_stock,
       is_exclusive, primary_category, n_listings
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn,
             count(*) OVER (PARTITION BY product_id) AS n_listings
      FROM products)
WHERE rn = 1
