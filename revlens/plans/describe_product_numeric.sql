-- Summary statistics of catalogue rating, price, loves and review count (bias-corrected shape).
WITH v AS (
    SELECT 'rating' AS column_name, CAST(rating AS DOUBLE) AS x FROM products
    UNION ALL SELECT 'price_usd', CAST(price_usd AS DOUBLE) FROM products
    UNION ALL SELECT 'loves_count', CAST(loves_count AS DOUBLE) FROM products
    UNION ALL SELECT 'reviews', CAST(reviews AS DOUBLE) FROM products
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max,
       CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skewness,
       CASE WHEN count(x) < 4 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE kurtosis(x) END AS kurtosis
FROM v
GROUP BY column_name
