-- Batch and interactive rating band of each catalogue listing.
SELECT file_row, product_id, rating,
       CASE WHEN rating > 0 AND rating <= 3.5 THEN 'Low (≤3.5)'
            WHEN rating > 3.5 AND rating <= 4.2 THEN 'Medium (3.5–4.2)'
            WHEN rating > 4.2 AND rating <= 5 THEN 'High (>4.2)' END AS tier_full,
       CASE WHEN rating > 0 AND rating <= 3 THEN 'Low (0–3)'
            WHEN rating > 3 AND rating <= 4 THEN 'Mid (3–4)'
            WHEN rating > 4 AND rating <= 5 THEN 'High (4–5)' END AS tier_lean
FROM products
