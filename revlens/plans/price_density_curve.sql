-- Gaussian kernel density of catalogue price (Scott's bandwidth) on 200 points, scaled to histogram counts.
WITH v AS (SELECT CAST(price_usd AS DOUBLE) AS x FROM products WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i AS grid_index, s.lo + i * (s.hi - s.lo) / 199.0 AS price FROM s, range(0, 200) r(i)),
d AS (
    SELECT g.grid_index, g.price, sum(exp(-((g.price - v.x) / s.h) * ((g.price - v.x) / s.h) / 2)) AS k
    FROM g, v, s GROUP BY g.grid_index, g.price
)
SELECT CAST(d.grid_index AS INTEGER) AS grid_index, d.price, d.k / (s.n * s.h * sqrt(2 * pi())) AS density,
       d.k / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 50.0 AS count_scaled
FROM d, s
