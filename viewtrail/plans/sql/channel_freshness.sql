SELECT channel_id, channel_title, processed_at,
    row_number() OVER (ORDER BY processed_at DESC, channel_id) AS position,
    processed_at < TIMESTAMPTZ '2024-01-30 00:00:00Z' AS is_stale
FROM channel_stats
