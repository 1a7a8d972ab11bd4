SELECT counters.*, published_at
FROM @flatten_video_stats AS counters JOIN @due_videos USING (video_id)
WHERE run_at = TIMESTAMPTZ '2024-01-31 00:00:00Z'
