WITH field_values AS (
    SELECT video_id, captured_at, view_count,
        unnest(['title', 'thumbnail_url', 'description', 'privacy_status']) AS field,
        unnest([title, thumbnail_url, description, privacy_status]) AS new_value
    FROM @parts/captures
)
SELECT video_id, captured_at, field, lag(captured_at) OVER in_time AS previous_at,
    lag(new_value) OVER in_time AS old_value, new_value, view_count
FROM field_values
WINDOW in_time AS (PARTITION BY video_id, field ORDER BY captured_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
