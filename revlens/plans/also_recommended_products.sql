WITH liked AS (
  SELECT DISTINCT author_id, product_id FROM reviews WHERE is_recommended = 1 AND product_id IS NOT NULL
), fans AS (
  SELECT product_id, count(*) AS n FROM liked GROUP BY ALL
), pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS n_both
  FROM liked a JOIN liked b ON a.author_id = b.author_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 3
), scored AS (
  SELECT p.product_id, related_product_id, n_both, n_both / sqrt(f.n::DOUBLE * g.n) AS similarity
  FROM pairs p JOIN fans f ON f.product_id = p.product_id JOIN fans g ON g.product_id = related_product_id
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS rank,
       related_product_id, n_both, similarity
FROM scored
QUALIFY rank <= 5
