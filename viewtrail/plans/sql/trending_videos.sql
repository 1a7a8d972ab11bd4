WITH gains AS (
    SELECT coalesce(category_id, '') AS category_id, video_id, channel_id,
        arg_max(view_count, scraped_at) FILTER (scraped_at > TIMESTAMPTZ '2024-01-30 00:00:00Z')
            AS views,
        views - coalesce(
            arg_max(view_count, scraped_at)
                FILTER (scraped_at <= TIMESTAMPTZ '2024-01-30 00:00:00Z'),
            CASE WHEN published_at > TIMESTAMPTZ '2024-01-30 00:00:00Z' THEN 0 END
        ) AS view_gain
    FROM videos JOIN @parts/readings USING (video_id)
    WHERE status = 'active' AND scraped_at <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
    GROUP BY videos.category_id, video_id, channel_id, published_at
)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY view_gain DESC, video_id)::INT AS position,
    video_id, channel_id, views, view_gain
FROM gains
WHERE view_gain > 0
QUALIFY position <= 10
