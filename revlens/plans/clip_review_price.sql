-- Review price capped into [0, 500]; missing stays missing.
SELECT source_file, row_index,
       CASE WHEN price_usd < 0 THEN 0.0 WHEN price_usd > 500 THEN 500.0 ELSE price_usd END AS price_usd
FROM reviews
