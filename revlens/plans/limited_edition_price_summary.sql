-- Size, mean and sample SD of price for limited-edition and standard listings, and the difference of means.
SELECT count(price_usd) FILTER (WHERE limited_edition = 1) AS n_a,
       avg(price_usd) FILTER (WHERE limited_edition = 1) AS mean_a,
       stddev_samp(price_usd) FILTER (WHERE limited_edition = 1) AS sd_a,
       count(price_usd) FILTER (WHERE limited_edition = 0) AS n_b,
       avg(price_usd) FILTER (WHERE limited_edition = 0) AS mean_b,
       stddev_samp(price_usd) FILTER (WHERE limited_edition = 0) AS sd_b,
       avg(price_usd) FILTER (WHERE limited_edition = 1) - avg(price_usd) FILTER (WHERE limited_edition = 0) AS diff
FROM products
