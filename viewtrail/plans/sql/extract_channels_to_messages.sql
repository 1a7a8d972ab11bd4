SELECT nullif(channel_id, '') AS message_key, * EXCLUDE (request_id, position)
FROM @flatten_channel_records
