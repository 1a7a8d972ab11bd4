SELECT channel_id, published_at, channel_age_days FROM @list_channels
