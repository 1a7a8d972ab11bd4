SELECT 'channel_stats' AS table_name, count(*) AS rows_archived,
    (SELECT count(*) FROM @rotate_channels) AS rows_loaded,
    (SELECT count(problem) FROM @read_seed_csv) AS rows_rejected
FROM channel_stats
UNION ALL SELECT 'videos', count(*), 0, 0 FROM videos
UNION ALL SELECT 'view_timeseries', count(*), 0, 0 FROM view_timeseries
