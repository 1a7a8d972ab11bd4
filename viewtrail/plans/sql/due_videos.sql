SELECT video_id, published_at, next_poll_at,
    row_number() OVER (ORDER BY next_poll_at, video_id) AS position
FROM videos
WHERE status = 'active' AND next_poll_at <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
