-- Per year and known skin type: eight products up to $50 recommended from earlier years, and how that year's reviews judged them.
WITH firsts AS (
    SELECT product_id, loves_count, primary_category, out_of_stock
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_row) AS rn FROM products)
    WHERE rn = 1
), years AS (
    SELECT *, lower(regexp_replace(skin_type, '^\s+|\s+$', '', 'g')) AS skin, CAST(coalesce(is_recommended, 0) AS INTEGER) AS rec,
           year(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(submission_time, '%Y-%m-%d')
                     WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(submission_time, '%Y-%m-%d %H:%M:%S') END) AS y
    FROM reviews
), known AS (
    SELECT * FROM years WHERE y IS NOT NULL AND skin NOT IN ('', 'unknown')
), tests AS (
    SELECT DISTINCT CAST(y AS INTEGER) AS test_year, skin FROM known
), metrics AS (
    SELECT t.test_year, t.skin, k.product_id, k.product_name, k.brand_name, k.price_usd, f.primary_category, f.loves_count,
           avg(k.rating) AS avg_rating, avg(k.rec) AS rec_rate
    FROM tests t JOIN known k ON k.skin = t.skin AND k.y < t.test_year JOIN firsts f ON f.product_id = k.product_id
    WHERE k.price_usd <= 50 AND k.product_name IS NOT NULL AND k.brand_name IS NOT NULL AND f.primary_category IS NOT NULL
      AND f.out_of_stock IS DISTINCT FROM 1
    GROUP BY ALL
    HAVING avg(k.rating) >= 3.5 AND count(k.rating) >= 3
), scored AS (
    SELECT *, max(loves_count) OVER (PARTITION BY test_year, skin) AS most FROM metrics
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_year, skin
        ORDER BY CASE WHEN most <> 0 THEN 0.5 * avg_rating + 0.3 * rec_rate + 0.2 * loves_count / most END DESC NULLS LAST,
                 product_id, product_name, brand_name, price_usd, primary_category) AS place
    FROM scored
), chosen AS (
    SELECT DISTINCT test_year, skin, product_id FROM ranked WHERE place <= 8
), judged AS (
    SELECT k.y, k.skin, k.rec, c.product_id IS NOT NULL AS hit
    FROM known k LEFT JOIN chosen c ON c.test_year = k.y AND c.skin = k.skin AND c.product_id = k.product_id
    WHERE k.price_usd <= 50
)
SELECT t.test_year, t.skin AS skin_type,
       (SELECT count(*) FROM chosen c WHERE c.test_year = t.test_year AND c.skin = t.skin) AS n_recommended,
       count(*) FILTER (j.hit) AS n_hits, count(*) FILTER (NOT j.hit) AS n_others,
       avg(j.rec) FILTER (j.hit) AS hit_rec_rate, avg(j.rec) FILTER (NOT j.hit) AS other_rec_rate
FROM tests t LEFT JOIN judged j ON j.y = t.test_year AND j.skin = t.skin
GROUP BY t.test_year, t.skin
