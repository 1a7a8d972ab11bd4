SELECT channel_id, subscriber_count, size_tier FROM @list_channels
