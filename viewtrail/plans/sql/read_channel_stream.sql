SELECT message_id, hex(message_key) AS message_key, hex(message_value) AS message_value, arrived_at
FROM channel_messages
