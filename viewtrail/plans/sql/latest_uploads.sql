SELECT asked_id AS playlist_id, position::INT AS position,
    item ->> '$.snippet.resourceId.videoId' AS video_id,
    coalesce(published_at, TIMESTAMPTZ '2024-01-31 00:00:00Z') AS playlist_added_at
FROM @parts/last_responses JOIN @parts/items USING (job, endpoint, request_id)
WHERE job = 'ingest' AND endpoint = 'playlistItems' AND asked_id <> '' AND position <= 50
    AND video_id <> ''
