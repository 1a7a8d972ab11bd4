WITH readings AS (SELECT * FROM @parts/readings),
leaders AS (
    SELECT video_id FROM readings GROUP BY video_id ORDER BY max(view_count) DESC, video_id LIMIT 10
)
SELECT id, video_id, scraped_at, view_count, like_count, comment_count,
    row_number() OVER (PARTITION BY video_id ORDER BY scraped_at) AS position
FROM readings SEMI JOIN leaders USING (video_id)
