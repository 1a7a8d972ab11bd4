WITH records AS (
    SELECT records.* REPLACE (items.published_at AS published_at), landing
    FROM @flatten_channel_records AS records
    JOIN @parts/items AS items USING (request_id, position)
    WHERE length(channel_id) BETWEEN 1 AND 64 AND length(channel_title) <= 255
        AND length(country) <= 10 AND total_views >= 0 AND records.subscriber_count >= 0
        AND records.video_count BETWEEN 0 AND 2147483647
), changes AS (
    SELECT channel_id, channel_title, channel_description,
        first(published_at) OVER landed AS published_at, first(country) OVER landed AS country,
        total_views, subscriber_count, video_count::INT AS video_count, processed_at
    FROM records
    WINDOW landed AS (PARTITION BY channel_id ORDER BY landing)
    QUALIFY lead(landing) OVER landed IS NULL
)
SELECT * FROM channel_stats ANTI JOIN changes USING (channel_id)
UNION ALL BY NAME
SELECT changes.* REPLACE (stored.published_at AS published_at, stored.country AS country),
    created_at, title, tier_category, uploads_playlist_id, last_checked_at
FROM changes JOIN channel_stats AS stored USING (channel_id)
UNION ALL BY NAME
SELECT *, processed_at AS created_at FROM changes ANTI JOIN channel_stats USING (channel_id)
