-- The catalogue without its known sparse columns.
SELECT * EXCLUDE (variation_desc, value_price_usd, sale_price_usd, child_max_price, child_min_price) FROM products
