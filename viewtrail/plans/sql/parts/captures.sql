-- One trend capture per video and moment.
SELECT * FROM video_trends
QUALIFY id = max(id) OVER (PARTITION BY video_id, captured_at)
