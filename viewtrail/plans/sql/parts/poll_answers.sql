-- What each poll run learned about each video.
SELECT *, if(least(view_count, like_count, comment_count) < 0, 'rejected', 'polled') AS outcome
FROM @flatten_video_stats
UNION ALL BY NAME
SELECT *, 'deleted' AS outcome FROM @detect_missing_videos
