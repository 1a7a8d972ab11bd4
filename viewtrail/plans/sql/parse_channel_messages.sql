WITH decoded AS (
    SELECT message_id, arrived_at, try(decode(message_value)) AS sent,
        CASE WHEN try(json_type(sent)) = 'OBJECT' THEN sent END AS record
    FROM channel_messages
), parsed AS (
    SELECT *,
        list_transform(
            json_extract(record, ['$.total_views', '$.subscriber_count', '$.video_count']),
            lambda n: try_cast(regexp_extract(n::VARCHAR, '^-?\d+$') AS BIGINT)
        ) AS counters,
        list_transform(
            json_extract_string(record, ['$.published_at', '$.processed_at']),
            lambda t:
                try_cast(regexp_extract(t, '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
        ) AS times
    FROM decoded
)
SELECT message_id, arrived_at AS kafka_timestamp,
    record ->> '$.channel_id' AS channel_id,
    record ->> '$.channel_title' AS channel_title,
    record ->> '$.channel_description' AS channel_description,
    times[1] AS published_at,
    record ->> '$.country' AS country,
    counters[1] AS total_views, counters[2] AS subscriber_count, counters[3] AS video_count,
    times[2] AS processed_at
FROM parsed
