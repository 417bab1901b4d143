-- Missing helpfulness replaced by the exact median of the known values.
SELECT source_file, row_index, coalesce(helpfulness, (SELECT median(helpfulness) FROM reviews)) AS helpfulness,
       helpfulness IS NULL AS was_filled
FROM reviews
