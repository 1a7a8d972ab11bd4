-- The usable messages, numbered in arrival order.
SELECT *, row_number() OVER (ORDER BY kafka_timestamp, message_id) AS arrival
FROM @parse_channel_messages
WHERE channel_id <> '' AND processed_at IS NOT NULL
