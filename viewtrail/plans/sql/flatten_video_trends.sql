SELECT id AS video_id, published_at,
    coalesce(CASE 'OBJECT'
        WHEN json_type(item, '$.snippet.thumbnails.maxres')
            THEN item ->> '$.snippet.thumbnails.maxres.url'
        WHEN json_type(item, '$.snippet.thumbnails.high')
            THEN item ->> '$.snippet.thumbnails.high.url'
        ELSE item ->> '$.snippet.thumbnails.default.url'
    END, '') AS thumbnail_url,
    view_count, like_count, comment_count,
    coalesce(item ->> '$.snippet.channelTitle', '') AS channel_title,
    coalesce(item ->> '$.snippet.title', '') AS title,
    coalesce(item ->> '$.snippet.description', '') AS description,
    json_extract_string(item, '$.snippet.tags[*]') AS tags,
    item ->> '$.snippet.categoryId' AS category_id,
    coalesce(item ->> '$.snippet.liveBroadcastContent', 'none') AS live_broadcast_content,
    coalesce(item ->> '$.contentDetails.duration', '') AS duration,
    coalesce(item ->> '$.contentDetails.dimension', '') AS dimension,
    coalesce(item ->> '$.contentDetails.definition', '') AS definition,
    coalesce(item ->> '$.contentDetails.caption', '') AS caption,
    coalesce((item ->> '$.contentDetails.licensedContent')::BOOLEAN, false) AS licensed_content,
    coalesce(item ->> '$.contentDetails.projection', '') AS projection,
    json_extract_string(item, '$.topicDetails.topicCategories[*]') AS topic_categories,
    coalesce(item ->> '$.status.uploadStatus', '') AS upload_status,
    coalesce(item ->> '$.status.privacyStatus', '') AS privacy_status,
    coalesce((item ->> '$.status.embeddable')::BOOLEAN, true) AS embeddable,
    coalesce((item ->> '$.status.publicStatsViewable')::BOOLEAN, true) AS public_stats_viewable
FROM @parts/items
WHERE job = 'trends' AND endpoint = 'videos' AND id IS NOT NULL
QUALIFY landing = max(landing) OVER (PARTITION BY id)
