SELECT channel_stats.*, avg_views_per_video, views_per_subscriber, engagement_ratio, size_tier
FROM channel_stats
JOIN @engagement_metrics USING (channel_id)
JOIN @parts/size_tiers ON subscriber_count BETWEEN fewest AND most
