SELECT tag, count(*) AS videos, count(DISTINCT channel_id) AS channels,
    sum(view_count)::BIGINT AS views, median(view_count) AS median_views
FROM @parts/video_tags LEFT JOIN @parts/latest_readings USING (video_id)
GROUP BY tag
