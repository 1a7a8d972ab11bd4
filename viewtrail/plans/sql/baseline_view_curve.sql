SELECT day::INT AS day,
    greatest(max(floor(median(views))) OVER (ORDER BY day), 0)::BIGINT AS views,
    count(video_id) AS videos
FROM range(1, 31) AS days (day) LEFT JOIN @daily_view_trajectory USING (day)
GROUP BY day
