-- Submission text read as a timestamp when it is a valid 'YYYY-MM-DD[ HH:MM:SS]', and its year.
WITH p AS (
    SELECT source_file, row_index, submission_time,
           CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(submission_time, '%Y-%m-%d')
                WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(submission_time, '%Y-%m-%d %H:%M:%S') END AS submitted_at
    FROM reviews
)
SELECT source_file, row_index, submission_time, submitted_at, CAST(year(submitted_at) AS INTEGER) AS submission_year
FROM p
