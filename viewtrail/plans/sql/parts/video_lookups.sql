-- Each job's last metadata item per video.
SELECT job, id AS video_id, published_at,
    item ->> '$.snippet.title' AS title,
    item ->> '$.snippet.description' AS description,
    coalesce(
        nullif(item ->> '$.snippet.thumbnails.maxres.url', ''),
        nullif(item ->> '$.snippet.thumbnails.standard.url', ''),
        nullif(item ->> '$.snippet.thumbnails.high.url', ''),
        nullif(item ->> '$.snippet.thumbnails.medium.url', ''),
        nullif(item ->> '$.snippet.thumbnails.default.url', '')
    ) AS thumbnail_url,
    try_cast(item -> '$.snippet.tags' AS VARCHAR[]) AS tags,
    item ->> '$.snippet.categoryId' AS category_id,
    item ->> '$.contentDetails.duration' AS duration
FROM @parts/items
WHERE endpoint = 'videos' AND id IS NOT NULL
QUALIFY landing = max(landing) OVER (PARTITION BY job, id)
