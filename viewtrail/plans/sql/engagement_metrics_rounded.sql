SELECT channel_id, avg_views_per_video, views_per_subscriber, engagement_ratio FROM @list_channels
