-- Every row of the live tables with what an import makes of it.
WITH broken AS (
    SELECT table_name, row_key FROM @row_violations
), channels AS (
    SELECT *, if(
        channel_id IN (SELECT row_key FROM broken WHERE table_name = 'channel_stats'),
        'limits', 'imported'
    ) AS outcome
    FROM channel_stats
), uploads AS (
    SELECT *, CASE
        WHEN video_id IN (SELECT row_key FROM broken WHERE table_name = 'videos') THEN 'limits'
        WHEN channel_id IN (SELECT channel_id FROM channels WHERE outcome = 'imported')
            THEN 'imported'
        ELSE 'no_parent'
    END AS outcome
    FROM videos
), snapshots AS (
    SELECT *, CASE
        WHEN id::VARCHAR IN (SELECT row_key FROM broken WHERE table_name = 'view_timeseries')
            THEN 'limits'
        WHEN video_id IN (SELECT video_id FROM uploads WHERE outcome = 'imported') THEN 'imported'
        ELSE 'no_parent'
    END AS outcome
    FROM view_timeseries
), everything (table_name, row_key, owner_id, outcome, moment, views) AS (
    SELECT 'channel_stats', channel_id, channel_id, outcome, processed_at, total_views FROM channels
    UNION ALL
    SELECT 'videos', video_id, channel_id, outcome, published_at, NULL FROM uploads
    UNION ALL
    SELECT 'view_timeseries', id::VARCHAR, video_id, outcome, scraped_at, view_count FROM snapshots
)
SELECT * FROM everything
