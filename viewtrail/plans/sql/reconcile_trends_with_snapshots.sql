SELECT trends.id AS trend_id, trends.video_id, captured_at, trends.view_count AS trend_views,
    scraped_at, readings.view_count AS snapshot_views,
    trend_views - snapshot_views AS view_difference
FROM video_trends AS trends ASOF LEFT JOIN @parts/readings AS readings
    ON trends.video_id = readings.video_id AND captured_at >= scraped_at
