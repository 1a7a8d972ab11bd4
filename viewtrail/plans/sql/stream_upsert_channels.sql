WITH changes AS (
    SELECT channel_id, channel_title, channel_description,
        first(published_at) OVER in_order AS published_at, first(country) OVER in_order AS country,
        total_views, subscriber_count, video_count::INT AS video_count, processed_at
    FROM @parts/usable_messages
    WHERE length(channel_id) <= 64 AND length(channel_title) <= 255
        AND coalesce(length(country), 0) <= 10
        AND total_views >= 0 AND subscriber_count >= 0 AND video_count BETWEEN 0 AND 2147483647
    WINDOW in_order AS (PARTITION BY channel_id ORDER BY processed_at, message_id)
    QUALIFY lead(message_id) OVER in_order IS NULL
), refreshed AS (
    SELECT changes.* REPLACE (stored.published_at AS published_at, stored.country AS country)
    FROM changes JOIN channel_stats AS stored USING (channel_id)
    WHERE changes.processed_at > stored.processed_at
)
SELECT * FROM refreshed
UNION ALL
SELECT * FROM changes ANTI JOIN channel_stats USING (channel_id)
UNION ALL
SELECT channel_id, channel_title, channel_description, published_at, country,
    total_views, subscriber_count, video_count, processed_at
FROM channel_stats ANTI JOIN refreshed USING (channel_id)
