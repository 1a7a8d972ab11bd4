SELECT channel_id,
    CASE WHEN video_count > 0 THEN total_views / video_count ELSE 0 END AS avg_views_per_video,
    CASE WHEN subscriber_count > 0 THEN total_views / subscriber_count ELSE 0 END
        AS views_per_subscriber,
    CASE WHEN total_views > 0 THEN 1e2 * subscriber_count / total_views ELSE 0 END
        AS engagement_ratio
FROM channel_stats
