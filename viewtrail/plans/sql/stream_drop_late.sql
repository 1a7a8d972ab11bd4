SELECT message_id, channel_id, processed_at,
    processed_at + INTERVAL 10 MINUTE <= max(processed_at) OVER (ORDER BY arrival) AS is_late
FROM @parts/usable_messages
