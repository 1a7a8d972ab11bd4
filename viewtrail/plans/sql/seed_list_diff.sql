WITH listed AS (
    SELECT channel_id, count(*) AS records FROM @read_seed_csv WHERE problem IS NULL GROUP BY ALL
)
SELECT channel_id,
    CASE WHEN channel_stats.channel_id IS NULL THEN 'added'
        WHEN records IS NULL THEN 'dropped' ELSE 'kept' END AS change,
    coalesce(records, 0) AS records, coalesce(videos, 0) AS tracked_videos,
    coalesce(snapshots, 0) AS snapshots
FROM listed
FULL JOIN channel_stats USING (channel_id)
LEFT JOIN @parts/channel_holdings USING (channel_id)
