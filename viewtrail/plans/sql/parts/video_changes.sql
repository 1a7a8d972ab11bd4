-- Each row of `written`, with how it differs from the stored video.
SELECT * EXCLUDE (is_new, changed),
    CASE WHEN is_new THEN 'inserted' WHEN changed = '' THEN 'unchanged' ELSE 'updated' END
        AS action,
    if(is_new, NULL, nullif(changed, '')) AS changed_columns
FROM (
    SELECT new.*, old.video_id IS NULL AS is_new, concat_ws(
        ',',
        if(new.category_id IS DISTINCT FROM old.category_id, 'category_id', NULL),
        if(new.channel_id IS DISTINCT FROM old.channel_id, 'channel_id', NULL),
        if(new.created_at IS DISTINCT FROM old.created_at, 'created_at', NULL),
        if(new.current_interval_hours IS DISTINCT FROM old.current_interval_hours,
            'current_interval_hours', NULL),
        if(new.description IS DISTINCT FROM old.description, 'description', NULL),
        if(new.duration IS DISTINCT FROM old.duration, 'duration', NULL),
        if(new.last_polled_at IS DISTINCT FROM old.last_polled_at, 'last_polled_at', NULL),
        if(new.next_poll_at IS DISTINCT FROM old.next_poll_at, 'next_poll_at', NULL),
        if(new.published_at IS DISTINCT FROM old.published_at, 'published_at', NULL),
        if(new.status IS DISTINCT FROM old.status, 'status', NULL),
        if(new.tags IS DISTINCT FROM old.tags, 'tags', NULL),
        if(new.thumbnail_url IS DISTINCT FROM old.thumbnail_url, 'thumbnail_url', NULL),
        if(new.title IS DISTINCT FROM old.title, 'title', NULL)
    ) AS changed
    FROM written AS new LEFT JOIN videos AS old ON new.video_id = old.video_id
)
