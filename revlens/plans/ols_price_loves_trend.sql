-- Least-squares line of ln(1 + loves) ('full') and of loves ('lean') on price, at 200 evenly spaced prices.
WITH base AS (SELECT CAST(price_usd AS DOUBLE) AS x, CAST(loves_count AS DOUBLE) AS y FROM products
              WHERE price_usd IS NOT NULL AND loves_count IS NOT NULL),
fits AS (
    SELECT 'full' AS preset, regr_slope(ln(1 + y), x) AS slope, regr_intercept(ln(1 + y), x) AS intercept,
           min(x) AS lo, max(x) AS hi FROM base
    UNION ALL
    SELECT 'lean', regr_slope(y, x), regr_intercept(y, x), min(x), max(x) FROM base
)
SELECT preset, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS price,
       intercept + slope * (lo + i * (hi - lo) / 199.0) AS y_fit, slope, intercept
FROM fits, range(0, 200) r(i)
