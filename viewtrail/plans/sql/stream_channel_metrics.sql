SELECT messages.* EXCLUDE (message_id, arrival),
    CASE WHEN video_count > 0 THEN total_views / video_count ELSE 0 END AS avg_views_per_video,
    CASE WHEN subscriber_count > 0 THEN total_views / subscriber_count ELSE 0 END
        AS views_per_subscriber,
    CASE WHEN total_views > 0 THEN 1e2 * subscriber_count / total_views ELSE 0 END
        AS engagement_ratio,
    size_tier
FROM @parts/usable_messages AS messages
JOIN @parts/size_tiers ON coalesce(subscriber_count, 0) BETWEEN fewest AND most
QUALIFY arrival = min(arrival) OVER (PARTITION BY channel_id)
