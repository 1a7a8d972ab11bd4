WITH history AS (
    SELECT * FROM (
        SELECT *, 'live' AS source FROM view_timeseries
        UNION ALL BY NAME
        SELECT *, 'archive' AS source FROM view_timeseries_archive
    )
    QUALIFY row_number() OVER (
        PARTITION BY video_id, scraped_at ORDER BY id DESC NULLS LAST, archive_id DESC
    ) = 1
), archived AS (
    SELECT video_id, channel_id FROM videos_archive
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY archived_at DESC, archive_id DESC) = 1
)
SELECT video_id, scraped_at, coalesce(videos.channel_id, archived.channel_id) AS channel_id,
    view_count, like_count, comment_count, source
FROM history
LEFT JOIN videos USING (video_id)
LEFT JOIN archived USING (video_id)
