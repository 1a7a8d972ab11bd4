WITH candidates AS (
    SELECT video_id, channel_id, next_poll_at,
        max(view_count) FILTER (scraped_at <= TIMESTAMPTZ '2024-01-24 00:00:00Z') AS views_before,
        max(view_count) FILTER (scraped_at > TIMESTAMPTZ '2024-01-24 00:00:00Z') AS views_now,
        100 * (views_now::HUGEINT - views_before) <= views_before AS is_dormant
    FROM videos JOIN view_timeseries USING (video_id)
    WHERE status = 'active' AND scraped_at <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
    GROUP BY video_id, channel_id, next_poll_at
    HAVING bool_or(scraped_at >= published_at + to_hours(30 * 24))
)
SELECT video_id, channel_id, views_before, views_now,
    if(is_dormant, 'archived', 'active') AS status,
    if(is_dormant, NULL, next_poll_at) AS next_poll_at
FROM candidates
