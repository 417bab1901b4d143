-- Zero-filled counts of listings by exclusivity and batch rating tier (observed levels only).
WITH t AS (
    SELECT is_exclusive,
           CASE WHEN rating > 0 AND rating <= 3.5 THEN 'Low (≤3.5)'
                WHEN rating > 3.5 AND rating <= 4.2 THEN 'Medium (3.5–4.2)'
                WHEN rating > 4.2 AND rating <= 5 THEN 'High (>4.2)' END AS rating_tier
    FROM products
), k AS (SELECT * FROM t WHERE is_exclusive IS NOT NULL AND rating_tier IS NOT NULL)
SELECT a.is_exclusive, b.rating_tier, count(k.is_exclusive) AS n
FROM (SELECT DISTINCT is_exclusive FROM k) a CROSS JOIN (SELECT DISTINCT rating_tier FROM k) b
LEFT JOIN k ON k.is_exclusive = a.is_exclusive AND k.rating_tier = b.rating_tier
GROUP BY ALL
