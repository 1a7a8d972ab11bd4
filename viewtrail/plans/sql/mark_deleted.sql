SELECT video_id, status, last_polled_at, next_poll_at, current_interval_hours
FROM @collect_timeseries
WHERE outcome = 'deleted'
