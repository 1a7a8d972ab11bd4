SELECT nullif(channel_id, '') AS message_key,
    to_json({
        channel_id: channel_id,
        channel_title: channel_title,
        channel_description: channel_description,
        published_at: strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        country: country,
        total_views: total_views,
        subscriber_count: subscriber_count,
        video_count: video_count,
        processed_at: strftime(processed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00')
    })::VARCHAR AS message_value
FROM channel_stats
