-- The poll is stated over `videos`, which here names the table that ingestion leaves.
WITH ingested AS MATERIALIZED (SELECT * FROM @ingest_channels)
SELECT * FROM (
    WITH videos AS (SELECT * FROM ingested),
    counts AS (
        SELECT video_id, count(*) AS snapshots
        FROM (SELECT video_id FROM view_timeseries
            UNION ALL SELECT video_id FROM @append_timeseries)
        GROUP BY video_id
    )
    SELECT channel_id, subscriber_count, count(video_id) AS tracked_videos,
        count(*) FILTER (polled.status = 'deleted') AS deleted_videos,
        count(*) FILTER (
            polled.status = 'active' AND polled.next_poll_at <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
        ) AS due_videos,
        coalesce(sum(snapshots), 0)::BIGINT AS snapshots
    FROM @upsert_channel_refresh
    LEFT JOIN videos USING (channel_id)
    LEFT JOIN @update_poll_state AS polled USING (video_id)
    LEFT JOIN counts USING (video_id)
    GROUP BY channel_id, subscriber_count
)
