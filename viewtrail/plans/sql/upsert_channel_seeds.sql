WITH seeds AS (SELECT * FROM @rotate_channels)
SELECT * FROM channel_stats ANTI JOIN seeds USING (channel_id)
UNION ALL
SELECT * FROM seeds ANTI JOIN channel_stats USING (channel_id)
UNION ALL
SELECT seeds.* REPLACE (
    stored.channel_description AS channel_description, stored.published_at AS published_at,
    stored.video_count AS video_count, stored.created_at AS created_at,
    stored.tier_category AS tier_category, stored.last_checked_at AS last_checked_at
)
FROM seeds JOIN channel_stats AS stored USING (channel_id)
