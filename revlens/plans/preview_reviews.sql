-- The first five review lines by shard and row index.
SELECT source_file, row_index, author_id, rating, is_recommended, submission_time, review_text, skin_type,
       product_id, price_usd
FROM reviews ORDER BY source_file, row_index LIMIT 5
