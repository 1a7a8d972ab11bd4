SELECT id, video_id, channel_title, title, captured_at, view_count, like_count, comment_count,
    row_number() OVER (PARTITION BY video_id ORDER BY captured_at DESC, id) AS position
FROM video_trends
