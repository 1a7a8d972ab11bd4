SELECT * FROM @list_channels LEFT JOIN @dominant_category USING (channel_id)
