-- Box-plot figures: price by the five largest categories, rating by interactive price tier, price by edition.
WITH top5 AS (
    SELECT primary_category FROM products WHERE primary_category IS NOT NULL AND price_usd IS NOT NULL
    GROUP BY primary_category ORDER BY count(*) DESC, primary_category LIMIT 5
), long AS (
    SELECT 'price_by_category' AS chart, p.primary_category AS grp, CAST(p.price_usd AS DOUBLE) AS value
    FROM products p JOIN top5 USING (primary_category)
    UNION ALL
    SELECT 'rating_by_price_tier',
           CASE WHEN price_usd > 0 AND price_usd <= 25 THEN 'Budget (<$25)'
                WHEN price_usd > 25 AND price_usd <= 50 THEN 'Mid ($25–50)'
                WHEN price_usd > 50 AND price_usd <= 100 THEN 'Premium ($50–100)'
                WHEN price_usd > 100 AND price_usd <= 500 THEN 'Luxury (>$100)' END,
           CAST(rating AS DOUBLE)
    FROM products
    UNION ALL
    SELECT 'price_by_edition', CASE WHEN limited_edition = 1 THEN 'Limited' WHEN limited_edition = 0 THEN 'Standard' END,
           CAST(price_usd AS DOUBLE)
    FROM products
), base AS (SELECT * FROM long WHERE grp IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
q AS (
    SELECT chart, grp, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM base GROUP BY chart, grp
)
SELECT q.chart, q.grp, q.n, q.mean, q.q1, q.median, q.q3,
       min(b.value) FILTER (WHERE b.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(b.value) FILTER (WHERE b.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE b.value < q.q1 - 1.5 * (q.q3 - q.q1) OR b.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN base b ON b.chart = q.chart AND b.grp = q.grp
GROUP BY q.chart, q.grp, q.n, q.mean, q.q1, q.median, q.q3
