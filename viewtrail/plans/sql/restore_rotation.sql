WITH latest AS (
    SELECT max(archived_at) AS archived_at FROM (
        SELECT archived_at FROM channel_stats_archive
        UNION SELECT archived_at FROM videos_archive
        UNION SELECT archived_at FROM view_timeseries_archive
    )
), owners AS (
    SELECT channel_id, arg_max(channel_title, archive_id) AS channel_title
    FROM channel_stats_archive JOIN latest USING (archived_at)
    GROUP BY channel_id
), histories AS (
    SELECT video_id, count(*) AS snapshots,
        last(view_count ORDER BY scraped_at, original_id NULLS LAST, archive_id) AS view_count
    FROM view_timeseries_archive JOIN latest USING (archived_at)
    GROUP BY video_id
)
SELECT video_id, channel_id, published_at, status, last_polled_at, next_poll_at,
    if(current_interval_hours BETWEEN 1 AND 999, current_interval_hours, 6)::DECIMAL(5, 2)
        AS current_interval_hours,
    coalesce(created_at, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS created_at,
    channel_title, coalesce(snapshots, 0) AS snapshots, view_count
FROM videos_archive JOIN latest USING (archived_at)
LEFT JOIN owners USING (channel_id)
LEFT JOIN histories USING (video_id)
QUALIFY archive_id = max(archive_id) OVER (PARTITION BY video_id)
