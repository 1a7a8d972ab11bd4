WITH RECURSIVE messages AS (SELECT * FROM @parts/usable_messages),
emitted (arrival) AS (
    SELECT min(arrival) FROM messages GROUP BY channel_id
    UNION ALL
    SELECT min(later.arrival)
    FROM emitted
    JOIN messages AS last USING (arrival)
    JOIN messages AS later ON later.channel_id = last.channel_id AND later.arrival > last.arrival
        AND later.processed_at > last.processed_at + INTERVAL 10 MINUTE
    GROUP BY later.channel_id
)
SELECT message_id, channel_id, processed_at, total_views, subscriber_count, video_count
FROM messages SEMI JOIN emitted USING (arrival)
