SELECT request_id, position::INT AS position, coalesce(id, '') AS channel_id,
    coalesce(item ->> '$.snippet.title', '') AS channel_title,
    coalesce(item ->> '$.snippet.description', '') AS channel_description,
    coalesce(published_text, '') AS published_at,
    coalesce(item ->> '$.snippet.country', '') AS country,
    view_count AS total_views, subscriber_count, video_count,
    TIMESTAMPTZ '2024-01-31 00:00:00Z' AS processed_at
FROM @parts/items
WHERE job = 'extract' AND endpoint = 'channels'
    AND list_has_any(requested_ids, (SELECT list(channel_id) FROM @explode_channel_lists))
