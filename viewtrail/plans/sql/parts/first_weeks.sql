-- The videos whose day-7 views are known.
SELECT videos.*, views AS views_7d
FROM videos JOIN @daily_view_trajectory USING (video_id)
WHERE day = 7
