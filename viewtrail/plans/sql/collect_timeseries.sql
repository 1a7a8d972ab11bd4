SELECT video_id, coalesce(outcome, 'pending') AS outcome,
    if(outcome = 'deleted', 'deleted', status) AS status,
    if(outcome IN ('polled', 'deleted'), run_at, last_polled_at) AS last_polled_at,
    CASE outcome WHEN 'polled' THEN planned.next_poll_at WHEN 'deleted' THEN NULL
        ELSE videos.next_poll_at END AS next_poll_at,
    if(outcome = 'polled', planned.current_interval_hours, videos.current_interval_hours)
        AS current_interval_hours,
    if(outcome = 'polled', view_count, NULL) AS view_count,
    if(outcome = 'polled', like_count, NULL) AS like_count,
    if(outcome = 'polled', comment_count, NULL) AS comment_count
FROM videos
SEMI JOIN @due_videos USING (video_id)
JOIN @poll_cadence AS planned USING (video_id)
LEFT JOIN (
    SELECT * FROM @parts/poll_answers WHERE run_at = TIMESTAMPTZ '2024-01-31 00:00:00Z'
) USING (video_id)
