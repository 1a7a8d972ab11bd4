SELECT id AS channel_id, coalesce(item ->> '$.snippet.title', '') AS channel_title,
    item ->> '$.snippet.description' AS channel_description, published_at,
    item ->> '$.snippet.country' AS country,
    view_count AS total_views, subscriber_count, video_count
FROM @parts/items
WHERE job = 'ingest' AND endpoint = 'channels' AND id <> ''
QUALIFY landing = max(landing) OVER (PARTITION BY id)
