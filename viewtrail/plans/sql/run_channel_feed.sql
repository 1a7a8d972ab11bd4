WITH first_records AS (
    SELECT records.* EXCLUDE (request_id, position) REPLACE (items.published_at AS published_at)
    FROM @flatten_channel_records AS records
    JOIN @parts/items AS items USING (request_id, position)
    WHERE channel_id <> ''
    QUALIFY landing = min(landing) OVER (PARTITION BY channel_id)
)
SELECT first_records.*,
    CASE WHEN video_count > 0 THEN total_views / video_count ELSE 0 END AS avg_views_per_video,
    CASE WHEN subscriber_count > 0 THEN total_views / subscriber_count ELSE 0 END
        AS views_per_subscriber,
    CASE WHEN total_views > 0 THEN 1e2 * subscriber_count / total_views ELSE 0 END
        AS engagement_ratio,
    size_tier
FROM first_records
JOIN @parts/size_tiers ON subscriber_count BETWEEN fewest AND most
