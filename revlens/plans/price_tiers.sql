-- Batch tier of the review price capped into [0, 500] and interactive tier of the raw price.
WITH c AS (
    SELECT source_file, row_index, price_usd,
           CASE WHEN price_usd < 0 THEN 0 WHEN price_usd > 500 THEN 500 ELSE price_usd END AS capped
    FROM reviews
)
SELECT source_file, row_index, price_usd,
       CASE WHEN capped > 0 AND capped <= 20 THEN 'Budget (<$20)'
            WHEN capped > 20 AND capped <= 50 THEN 'Mid-Range ($20-50)'
            WHEN capped > 50 AND capped <= 100 THEN 'Premium ($50-100)'
            WHEN capped > 100 AND capped <= 500 THEN 'Luxury (>$100)' END AS tier_full,
       CASE WHEN price_usd > 0 AND price_usd <= 25 THEN 'Budget (<$25)'
            WHEN price_usd > 25 AND price_usd <= 50 THEN 'Mid ($25–50)'
            WHEN price_usd > 50 AND price_usd <= 100 THEN 'Premium ($50–100)'
            WHEN price_usd > 100 AND price_usd <= 500 THEN 'Luxury (>$100)' END AS tier_lean
FROM c
