-- Fifty equal-width catalogue price bins from min to max (last bin holds max), with mean and median.
WITH v AS (SELECT CAST(price_usd AS DOUBLE) AS x FROM products WHERE price_usd IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w, avg(x) AS mean, median(x) AS median FROM v),
b AS (
    SELECT CASE WHEN s.w = 0 THEN 1
                ELSE least(50, greatest(1, CAST(floor((v.x - s.lo) / s.w) AS INTEGER) + 1)) END AS raw, v.x, s.lo, s.w
    FROM v, s
), fixed AS (
    SELECT CASE WHEN w > 0 AND raw > 1 AND x < lo + (raw - 1) * w THEN raw - 1
                WHEN w > 0 AND raw < 50 AND x >= lo + raw * w THEN raw + 1 ELSE raw END AS bin
    FROM b
), c AS (SELECT bin, count(*) AS n FROM fixed GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * s.w AS bin_lo, s.lo + g.bin * s.w AS bin_hi,
       coalesce(c.n, 0) AS n, s.mean AS price_mean, s.median AS price_median
FROM s, range(1, 51) g(bin) LEFT JOIN c ON c.bin = g.bin
