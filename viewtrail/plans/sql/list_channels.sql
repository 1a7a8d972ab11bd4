-- DuckDB divides decimals as doubles, so the rounding is written out in whole numbers.
SELECT channel_id, channel_title, channel_description, published_at, country,
    total_views, subscriber_count, video_count, processed_at, created_at,
    CASE WHEN video_count > 0
        THEN sign(views) * ((200 * abs(views) + uploads) // (2 * uploads)) / 1e2
        ELSE 0 END AS avg_views_per_video,
    CASE WHEN fans > 0 THEN sign(views) * ((20000 * abs(views) + fans) // (2 * fans)) / 1e4
        ELSE 0 END AS views_per_subscriber,
    CASE WHEN views > 0 THEN sign(fans) * ((200000000 * abs(fans) + views) // (2 * views)) / 1e6
        ELSE 0 END AS engagement_ratio,
    size_tier,
    ((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00Z') - epoch_us(published_at)) // 86400000000)::INT
        AS channel_age_days
FROM (
    SELECT *, total_views::HUGEINT AS views, subscriber_count::HUGEINT AS fans,
        video_count::HUGEINT AS uploads
    FROM channel_stats
)
JOIN @parts/size_tiers ON subscriber_count BETWEEN fewest AND most
