SELECT video_id, channel_id, status, coalesce(snapshots, 0) AS snapshots,
    scraped_at, view_count, like_count, comment_count,
    CASE WHEN view_count > 0 THEN like_count / view_count WHEN view_count <= 0 THEN 0 END
        AS like_rate,
    CASE WHEN view_count > 0 THEN comment_count / view_count WHEN view_count <= 0 THEN 0 END
        AS comment_rate
FROM videos LEFT JOIN @parts/latest_readings USING (video_id)
