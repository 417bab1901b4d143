-- Catalogue rows, review rows, distinct brands and mean catalogue rating.
SELECT (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM reviews) AS n_reviews,
       (SELECT count(DISTINCT brand_name) FROM products) AS n_brands,
       (SELECT avg(rating) FROM products) AS mean_rating
