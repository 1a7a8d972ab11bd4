WITH uploads AS (
    SELECT *, 'active' AS status, TIMESTAMPTZ '2024-01-31 00:00:00Z' AS last_polled_at,
        last_polled_at AS next_poll_at
    FROM @enrich_uploads
    WHERE length(video_id) <= 64 AND length(channel_id) <= 64 AND coalesce(length(title), 0) <= 255
        AND coalesce(length(category_id), 0) <= 16 AND coalesce(length(duration), 0) <= 32
)
SELECT * FROM videos ANTI JOIN uploads USING (video_id)
UNION ALL BY NAME
SELECT uploads.*, coalesce(current_interval_hours, 1)::DECIMAL(5, 2) AS current_interval_hours,
    coalesce(created_at, uploads.last_polled_at) AS created_at
FROM uploads LEFT JOIN videos USING (video_id)
