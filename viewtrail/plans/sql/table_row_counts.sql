SELECT 'channel_stats' AS table_name, count(*) AS row_count FROM channel_stats
UNION ALL SELECT 'videos', count(*) FROM videos
UNION ALL SELECT 'view_timeseries', count(*) FROM view_timeseries
