SELECT video_id, published_at,
    TIMESTAMPTZ '2024-01-31 00:00:00Z' + to_minutes(if(is_young, 15, 60)) AS next_poll_at,
    if(is_young, 0.25, 1)::DECIMAL(5, 2) AS current_interval_hours
FROM (SELECT *, published_at > TIMESTAMPTZ '2024-01-30 22:00:00Z' AS is_young FROM videos)
