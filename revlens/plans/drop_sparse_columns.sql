-- Share of nulls per catalogue column and whether it exceeds one half.
WITH ratios AS (
SELECT 'product_id' AS column_name, avg(CAST(product_id IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'product_name' AS column_name, avg(CAST(product_name IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'brand_id' AS column_name, avg(CAST(brand_id IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'brand_name' AS column_name, avg(CAST(brand_name IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'loves_count' AS column_name, avg(CAST(loves_count IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'rating' AS column_name, avg(CAST(rating IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'reviews' AS column_name, avg(CAST(reviews IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'size' AS column_name, avg(CAST(size IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'variation_type' AS column_name, avg(CAST(variation_type IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'variation_value' AS column_name, avg(CAST(variation_value IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'variation_desc' AS column_name, avg(CAST(variation_desc IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'ingredients' AS column_name, avg(CAST(ingredients IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'price_usd' AS column_name, avg(CAST(price_usd IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'value_price_usd' AS column_name, avg(CAST(value_price_usd IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'sale_price_usd' AS column_name, avg(CAST(sale_price_usd IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'limited_edition' AS column_name, avg(CAST(limited_edition IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'new' AS column_name, avg(CAST(new IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'online_only' AS column_name, avg(CAST(online_only IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'out_of_stock' AS column_name, avg(CAST(out_of_stock IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'is_exclusive' AS column_name, avg(CAST(is_exclusive IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'highlights' AS column_name, avg(CAST(highlights IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'primary_category' AS column_name, avg(CAST(primary_category IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'secondary_category' AS column_name, avg(CAST(secondary_category IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'tertiary_category' AS column_name, avg(CAST(tertiary_category IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'child_count' AS column_name, avg(CAST(child_count IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'child_max_price' AS column_name, avg(CAST(child_max_price IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'child_min_price' AS column_name, avg(CAST(child_min_price IS NULL AS DOUBLE)) AS null_ratio FROM products
UNION ALL SELECT 'file_row' AS column_name, avg(CAST(file_row IS NULL AS DOUBLE)) AS null_ratio FROM products
)
SELECT column_name, null_ratio, null_ratio > 0.5 AS dropped FROM ratios
