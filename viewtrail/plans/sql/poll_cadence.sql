SELECT video_id, published_at, as_of + to_microseconds(wait) AS next_poll_at,
    interval_hours AS current_interval_hours
FROM (SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00Z' AS as_of FROM videos)
JOIN @parts/cadence_steps ON epoch_us(as_of) - epoch_us(published_at) BETWEEN youngest AND oldest
