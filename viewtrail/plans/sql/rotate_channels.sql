SELECT channel_id, channel_title, NULL::VARCHAR AS channel_description,
    NULL::TIMESTAMPTZ AS published_at, country, total_views, subscriber_count, 0 AS video_count,
    TIMESTAMPTZ '2024-01-31 00:00:00Z' AS processed_at, processed_at AS created_at,
    channel_title AS title, NULL::VARCHAR AS tier_category, uploads_playlist_id,
    NULL::TIMESTAMPTZ AS last_checked_at
FROM @read_seed_csv
WHERE problem IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY channel_id)
