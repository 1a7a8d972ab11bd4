SELECT *, count(*) AS row_count
FROM (
    SELECT 'channel_stats' AS table_name, 'channel_id' AS key_name, channel_id AS key_value
    FROM channel_stats
    UNION ALL SELECT 'videos', 'video_id', video_id FROM videos
    UNION ALL SELECT 'view_timeseries', 'id', id::VARCHAR FROM view_timeseries
    UNION ALL SELECT 'view_timeseries', 'video_id,scraped_at',
        video_id || '@' || epoch_us(scraped_at)
    FROM view_timeseries
    UNION ALL SELECT 'video_trends', 'id', id::VARCHAR FROM video_trends
    UNION ALL SELECT 'video_trends', 'video_id,captured_at',
        video_id || '@' || epoch_us(captured_at)
    FROM video_trends
    UNION ALL SELECT 'api_responses', 'request_id', request_id FROM api_responses
)
GROUP BY ALL
HAVING count(*) > 1
