WITH compact AS (SELECT * FROM @parts/compact_numbers)
SELECT channel_id, channel_title,
    (SELECT label FROM compact WHERE number = subscriber_count) AS subscribers,
    (SELECT label FROM compact WHERE number = total_views) AS views,
    (SELECT label FROM compact WHERE number = video_count) AS videos,
    size_tier, tier_slug
FROM channel_stats
JOIN @parts/size_tiers ON subscriber_count BETWEEN fewest AND most
