WITH gone AS (
    SELECT TIMESTAMPTZ '2024-01-31 00:00:00Z' AS removed_at, channel_id
    FROM channel_stats
    WHERE coalesce(uploads_playlist_id, '') = ''
)
SELECT removed_at, channel_id, video_id, count(id) AS snapshots, max(id) AS last_snapshot_id
FROM gone JOIN videos USING (channel_id) LEFT JOIN view_timeseries USING (video_id)
GROUP BY ALL
UNION ALL
SELECT removed_at, channel_id, NULL, 0, NULL FROM gone
