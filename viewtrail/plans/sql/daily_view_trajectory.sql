WITH days AS (
    SELECT video_id, day::INT AS day, published_at + to_hours(24 * day) AS ends_at
    FROM (SELECT video_id, published_at, unnest(range(1, 31)) AS day FROM videos)
    JOIN @parts/latest_readings USING (video_id)
    WHERE ends_at <= scraped_at
)
SELECT days.video_id, day, view_count AS views
FROM days ASOF JOIN @parts/readings AS readings
    ON days.video_id = readings.video_id AND ends_at >= scraped_at
