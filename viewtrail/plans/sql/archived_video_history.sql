WITH owners AS (
    SELECT channel_id, archived_at, channel_title, subscriber_count
    FROM channel_stats_archive
    QUALIFY archive_id = max(archive_id) OVER (PARTITION BY channel_id, archived_at)
), last_snapshots AS (
    SELECT video_id, archived_at, count(*) OVER rotation AS snapshots, scraped_at, view_count
    FROM view_timeseries_archive
    WINDOW rotation AS (PARTITION BY video_id, archived_at)
    QUALIFY row_number() OVER (rotation ORDER BY scraped_at DESC, archive_id DESC) = 1
)
SELECT queue.*,
    row_number() OVER (PARTITION BY video_id ORDER BY archived_at DESC, archive_id) AS position,
    channel_title, subscriber_count, coalesce(snapshots, 0) AS snapshots,
    scraped_at AS last_scraped_at, view_count
FROM videos_archive AS queue
LEFT JOIN owners USING (channel_id, archived_at)
LEFT JOIN last_snapshots USING (video_id, archived_at)
