SELECT video_id, status, run_at AS last_polled_at, planned.next_poll_at,
    planned.current_interval_hours, view_count, like_count, comment_count
FROM videos
JOIN @poll_cadence_two_tier AS planned USING (video_id)
JOIN @parts/poll_answers USING (video_id)
WHERE run_at = TIMESTAMPTZ '2024-01-31 00:00:00Z' AND videos.next_poll_at <= run_at
    AND outcome = 'polled'
