WITH changes AS (
    SELECT * REPLACE (video_count::INT AS video_count),
        TIMESTAMPTZ '2024-01-31 00:00:00Z' AS processed_at
    FROM @flatten_channel_refresh
    WHERE length(channel_id) <= 64 AND length(channel_title) <= 255
        AND coalesce(length(country), 0) <= 10
        AND total_views >= 0 AND subscriber_count >= 0 AND video_count BETWEEN 0 AND 2147483647
)
SELECT * FROM channel_stats ANTI JOIN changes USING (channel_id)
UNION ALL BY NAME
SELECT changes.*, coalesce(created_at, changes.processed_at) AS created_at,
    title, tier_category, uploads_playlist_id, last_checked_at
FROM changes LEFT JOIN channel_stats USING (channel_id)
