WITH updates AS (
    SELECT video_id, title, description, thumbnail_url, tags, category_id, duration
    FROM @parts/video_lookups JOIN @backfill_outcomes USING (video_id)
    WHERE job = 'backfill' AND outcome = 'updated'
)
SELECT * FROM videos ANTI JOIN updates USING (video_id)
UNION ALL BY NAME
SELECT updates.*, channel_id, published_at, status, last_polled_at, next_poll_at,
    current_interval_hours, created_at
FROM updates JOIN videos USING (video_id)
