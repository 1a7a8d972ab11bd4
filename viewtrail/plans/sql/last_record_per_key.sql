SELECT channel_id, message_id, kafka_timestamp AS arrived_at,
    * EXCLUDE (channel_id, message_id, kafka_timestamp, arrival)
FROM @parts/usable_messages
QUALIFY arrival = max(arrival) OVER (PARTITION BY channel_id)
