SELECT video_id, channel_id, published_at, status, last_polled_at, next_poll_at,
    current_interval_hours, created_at,
    row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC, video_id) AS position
FROM videos
