SELECT row_number() OVER (ORDER BY total_views DESC, channel_id)::INT AS position,
    channel_id, channel_title, total_views
FROM channel_stats
QUALIFY position <= 10
