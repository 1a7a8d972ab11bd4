-- The poll is stated over `videos`, which inside it names the table that ingestion leaves.
WITH ingested AS MATERIALIZED (SELECT * FROM @ingest_channels),
polled AS (WITH videos AS (FROM ingested) SELECT * FROM @update_poll_state),
appended AS (WITH videos AS (FROM ingested) SELECT * FROM @append_timeseries),
channel_changes AS (
    WITH written AS (SELECT * FROM @upsert_channel_refresh) SELECT * FROM @parts/channel_changes
),
video_changes AS (
    WITH written AS (
        SELECT polled.*, ingested.* EXCLUDE (
            video_id, status, last_polled_at, next_poll_at, current_interval_hours
        )
        FROM ingested JOIN polled USING (video_id)
    )
    SELECT * FROM @parts/video_changes
)
SELECT 'channel_stats' AS table_name, channel_id AS row_key, action, changed_columns,
    processed_at AS row_time, total_views AS views
FROM channel_changes WHERE action != 'unchanged'
UNION ALL
SELECT 'videos', video_id, action, changed_columns, next_poll_at, NULL
FROM video_changes WHERE action != 'unchanged'
UNION ALL
SELECT 'view_timeseries', video_id, 'inserted', NULL, scraped_at, view_count FROM appended
