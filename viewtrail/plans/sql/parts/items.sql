-- Each item of a good response, with its landing order, its publish time and its counters.
WITH items AS (
    SELECT request_id, job, run_at, endpoint, requested_ids, fetched_at,
        unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM @parts/requests
), parsed AS (
    SELECT *, item ->> '$.snippet.publishedAt' AS published_text,
        list_transform(
            json_extract_string(item, [
                '$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount',
                '$.statistics.subscriberCount', '$.statistics.videoCount'
            ]),
            lambda n: coalesce(try_cast(regexp_extract(n, '^\s*[+-]?\d+\s*$') AS BIGINT), 0)
        ) AS counters
    FROM items
)
SELECT * EXCLUDE (counters), item ->> '$.id' AS id,
    row_number() OVER (ORDER BY fetched_at, request_id, position) AS landing,
    try_cast(regexp_extract(published_text, '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
        AS published_at,
    counters[1] AS view_count, counters[2] AS like_count, counters[3] AS comment_count,
    counters[4] AS subscriber_count, counters[5] AS video_count
FROM parsed
