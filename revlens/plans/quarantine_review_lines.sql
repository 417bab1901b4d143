WITH checked AS (
  SELECT source_file, row_index, product_id, submission_time, rating, list_filter([
    CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown product' END,
    CASE WHEN submission_time IS NULL OR NOT regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              OR try_cast(submission_time AS TIMESTAMP) IS NULL THEN 'invalid date' END,
    CASE WHEN rating IS NULL THEN 'missing rating' END], lambda reason: reason IS NOT NULL) AS reasons
  FROM reviews
)
SELECT source_file, row_index, product_id, submission_time, rating, unnest(reasons) AS reason
FROM checked
