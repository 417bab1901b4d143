-- The catalogue with the wanted columns it has, plus file_row.
SELECT file_row, product_id, product_name, brand_name, loves_count, rating, reviews, price_usd, limited_edition, new,
       online_only, out_of_stock, is_exclusive, primary_category, secondary_category
FROM products
