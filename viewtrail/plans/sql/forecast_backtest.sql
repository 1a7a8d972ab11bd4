WITH known AS (
    SELECT day, views, published_at < TIMESTAMPTZ '2023-12-10 00:00:00Z' AS is_earlier
    FROM @daily_view_trajectory JOIN videos USING (video_id)
), curve AS (
    SELECT day,
        greatest(max(floor(median(views) FILTER (is_earlier))) OVER (ORDER BY day), 0)::BIGINT
            AS forecast_views
    FROM range(1, 31) AS days (day) LEFT JOIN known USING (day)
    GROUP BY day
)
SELECT day::INT AS day, forecast_views, count(views) AS test_videos,
    avg(abs(views - forecast_views)) AS mean_absolute_error,
    median(abs(views - forecast_views)) AS median_absolute_error,
    avg((2 * views >= forecast_views AND views <= 2 * forecast_views)::INT) AS within_factor_two
FROM curve LEFT JOIN (SELECT * FROM known WHERE NOT is_earlier) USING (day)
GROUP BY day, forecast_views
