-- Each row of `written`, with how it differs from the stored channel.
SELECT * EXCLUDE (is_new, changed),
    CASE WHEN is_new THEN 'inserted' WHEN changed = '' THEN 'unchanged' ELSE 'updated' END
        AS action,
    if(is_new, NULL, nullif(changed, '')) AS changed_columns
FROM (
    SELECT new.*, old.channel_id IS NULL AS is_new, concat_ws(
        ',',
        if(new.channel_description IS DISTINCT FROM old.channel_description,
            'channel_description', NULL),
        if(new.channel_title IS DISTINCT FROM old.channel_title, 'channel_title', NULL),
        if(new.country IS DISTINCT FROM old.country, 'country', NULL),
        if(new.created_at IS DISTINCT FROM old.created_at, 'created_at', NULL),
        if(new.last_checked_at IS DISTINCT FROM old.last_checked_at, 'last_checked_at', NULL),
        if(new.processed_at IS DISTINCT FROM old.processed_at, 'processed_at', NULL),
        if(new.published_at IS DISTINCT FROM old.published_at, 'published_at', NULL),
        if(new.subscriber_count IS DISTINCT FROM old.subscriber_count, 'subscriber_count', NULL),
        if(new.tier_category IS DISTINCT FROM old.tier_category, 'tier_category', NULL),
        if(new.title IS DISTINCT FROM old.title, 'title', NULL),
        if(new.total_views IS DISTINCT FROM old.total_views, 'total_views', NULL),
        if(new.uploads_playlist_id IS DISTINCT FROM old.uploads_playlist_id,
            'uploads_playlist_id', NULL),
        if(new.video_count IS DISTINCT FROM old.video_count, 'video_count', NULL)
    ) AS changed
    FROM written AS new LEFT JOIN channel_stats AS old ON new.channel_id = old.channel_id
)
