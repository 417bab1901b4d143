-- Batch sentiment rule and interactive sentiment bins of each review's star rating.
SELECT source_file, row_index, rating,
       CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment_rule,
       CASE WHEN rating > 0 AND rating <= 2 THEN 'Negative (1–2)'
            WHEN rating > 2 AND rating <= 3 THEN 'Neutral (3)'
            WHEN rating > 3 AND rating <= 5 THEN 'Positive (4–5)' END AS sentiment_bin
FROM reviews
