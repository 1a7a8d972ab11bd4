WITH channels AS (
    SELECT 'channel_stats' AS table_name, channel_id AS row_key, * FROM channel_stats
    UNION ALL BY NAME
    SELECT 'channel_messages' AS table_name, message_id::VARCHAR AS row_key, *,
        kafka_timestamp AS created_at
    FROM @parts/usable_messages
), checks AS (
    SELECT table_name, row_key, unnest([
        ('channel_id', 'not_null', channel_id IS NULL),
        ('channel_title', 'not_null', channel_title IS NULL),
        ('total_views', 'not_null', total_views IS NULL),
        ('subscriber_count', 'not_null', subscriber_count IS NULL),
        ('video_count', 'not_null', video_count IS NULL),
        ('processed_at', 'not_null', processed_at IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('channel_id', 'max_length', length(channel_id) > 64),
        ('channel_title', 'max_length', length(channel_title) > 255),
        ('country', 'max_length', length(country) > 10),
        ('title', 'max_length', length(title) > 255),
        ('tier_category', 'max_length', length(tier_category) > 64),
        ('uploads_playlist_id', 'max_length', length(uploads_playlist_id) > 64),
        ('total_views', 'counter_range', total_views < 0),
        ('subscriber_count', 'counter_range', subscriber_count < 0),
        ('video_count', 'counter_range', video_count NOT BETWEEN 0 AND 2147483647)
    ]) AS verdict
    FROM channels
    UNION ALL
    SELECT 'videos', video_id, unnest([
        ('video_id', 'not_null', video_id IS NULL),
        ('channel_id', 'not_null', channel_id IS NULL),
        ('published_at', 'not_null', published_at IS NULL),
        ('status', 'not_null', status IS NULL),
        ('current_interval_hours', 'not_null', current_interval_hours IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('video_id', 'max_length', length(video_id) > 64),
        ('channel_id', 'max_length', length(channel_id) > 64),
        ('status', 'max_length', length(status) > 16),
        ('title', 'max_length', length(title) > 255),
        ('category_id', 'max_length', length(category_id) > 16),
        ('duration', 'max_length', length(duration) > 32),
        ('status', 'allowed_status', status NOT IN ('active', 'archived', 'deleted')),
        ('current_interval_hours', 'positive_interval', current_interval_hours <= 0)
    ])
    FROM videos
    UNION ALL
    SELECT 'view_timeseries', id::VARCHAR, unnest([
        ('id', 'not_null', id IS NULL),
        ('video_id', 'not_null', video_id IS NULL),
        ('scraped_at', 'not_null', scraped_at IS NULL),
        ('view_count', 'not_null', view_count IS NULL),
        ('like_count', 'not_null', like_count IS NULL),
        ('comment_count', 'not_null', comment_count IS NULL),
        ('video_id', 'max_length', length(video_id) > 64),
        ('view_count', 'counter_range', view_count < 0),
        ('like_count', 'counter_range', like_count < 0),
        ('comment_count', 'counter_range', comment_count < 0)
    ])
    FROM view_timeseries
)
SELECT table_name, row_key, verdict[1] AS column_name, verdict[2] AS rule
FROM checks
WHERE verdict[3]
