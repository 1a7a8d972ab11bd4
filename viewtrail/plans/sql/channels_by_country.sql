SELECT channel_id, channel_title, country, total_views, subscriber_count, video_count
FROM channel_stats
WHERE country = 'US'
