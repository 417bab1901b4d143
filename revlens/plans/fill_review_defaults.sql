-- Fixed defaults for missing review fields.
SELECT source_file, row_index, coalesce(is_recommended, 0.0) AS is_recommended,
       coalesce(review_text, 'No Review') AS review_text, coalesce(review_title, 'No Title') AS review_title,
       coalesce(skin_tone, 'Unknown') AS skin_tone, coalesce(eye_color, 'Unknown') AS eye_color,
       coalesce(skin_type, 'Unknown') AS skin_type, coalesce(hair_color, 'Unknown') AS hair_color
FROM reviews
