WITH channels AS (
    SELECT coalesce(country, '') AS place, size_tier AS tier, subscriber_count, total_views
    FROM @list_channels
)
SELECT ['country_tier', 'country', 'tier', 'all'][grouping(place, tier) + 1] AS level,
    coalesce(place, '(all)') AS country, coalesce(tier, '(all)') AS size_tier,
    count(*) AS channels,
    sum(subscriber_count)::BIGINT AS subscribers,
    sum(total_views)::BIGINT AS views,
    median(subscriber_count) AS median_subscribers,
    CASE WHEN views > 0 THEN 1e2 * subscribers / views ELSE 0 END AS engagement_ratio
FROM channels
GROUP BY CUBE (place, tier)
