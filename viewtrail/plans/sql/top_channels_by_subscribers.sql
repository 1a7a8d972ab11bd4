SELECT row_number() OVER (ORDER BY subscriber_count DESC, channel_id)::INT AS position,
    channel_id, channel_title, subscriber_count, engagement_ratio
FROM @list_channels
QUALIFY position <= 10
