WITH wanted AS (
    SELECT 'poll' AS job, video_id AS id, position FROM @due_videos
    UNION ALL SELECT 'backfill', video_id, position FROM @videos_missing_metadata
    UNION ALL SELECT 'ingest', channel_id, position FROM @active_channels
    UNION ALL SELECT 'extract', channel_id, row_number() OVER (ORDER BY list_id, position)
    FROM @explode_channel_lists
)
SELECT job, (position + 49) // 50 AS batch_no, count(*)::INT AS id_count,
    string_agg(id, ',' ORDER BY position) AS ids
FROM wanted
GROUP BY ALL
