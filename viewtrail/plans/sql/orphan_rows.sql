SELECT 'videos' AS table_name, video_id AS row_key, channel_id AS missing_key
FROM videos ANTI JOIN channel_stats USING (channel_id)
UNION ALL
SELECT 'view_timeseries', id::VARCHAR, video_id
FROM view_timeseries ANTI JOIN videos USING (video_id)
