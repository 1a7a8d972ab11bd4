WITH uploads AS (
    SELECT video_id, channel_id, playlist_added_at AS published_at, 'active' AS status,
        TIMESTAMPTZ '2024-01-31 00:00:00Z' AS last_polled_at, last_polled_at AS next_poll_at
    FROM @flatten_uploads
    WHERE length(video_id) <= 64 AND length(channel_id) <= 64
)
SELECT * FROM videos ANTI JOIN uploads USING (video_id)
UNION ALL BY NAME
SELECT uploads.*, coalesce(current_interval_hours, 1)::DECIMAL(5, 2) AS current_interval_hours,
    coalesce(created_at, uploads.last_polled_at) AS created_at,
    title, description, thumbnail_url, tags, category_id, duration
FROM uploads LEFT JOIN videos USING (video_id)
