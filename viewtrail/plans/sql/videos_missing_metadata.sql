SELECT video_id, row_number() OVER (ORDER BY video_id) AS position FROM videos WHERE title IS NULL
