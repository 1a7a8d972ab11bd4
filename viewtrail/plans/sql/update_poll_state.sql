WITH due AS (
    SELECT video_id, status, last_polled_at, next_poll_at, current_interval_hours
    FROM @collect_timeseries
)
SELECT * FROM due
UNION ALL
SELECT video_id, status, last_polled_at, next_poll_at, current_interval_hours
FROM videos ANTI JOIN due USING (video_id)
