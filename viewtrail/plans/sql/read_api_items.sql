SELECT request_id, position::INT AS position, job, run_at, endpoint, fetched_at,
    CASE WHEN endpoint = 'playlistItems'
        THEN coalesce(item ->> '$.snippet.resourceId.videoId', item ->> '$.contentDetails.videoId')
        ELSE id END AS item_id
FROM @parts/items
