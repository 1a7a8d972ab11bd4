WITH placed AS (
    SELECT channel_id, epoch_us(arrived_at) - epoch_us(processed_at) AS delay,
        time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM channel_messages LEFT JOIN @parts/usable_messages USING (message_id)
)
SELECT window_start, count(*) AS messages, count(*) - count(channel_id) AS unusable,
    count(*) FILTER (delay > 600000000) AS delayed, max(delay) / 1e6 AS max_delay_seconds
FROM placed
GROUP BY window_start
