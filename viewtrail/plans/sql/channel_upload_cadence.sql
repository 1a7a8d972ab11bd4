WITH uploads AS (
    SELECT channel_id, published_at,
        epoch_us(published_at)
            - lag(epoch_us(published_at)) OVER (PARTITION BY channel_id ORDER BY published_at)
                AS gap,
        date_trunc('week', published_at AT TIME ZONE 'UTC')::DATE AS week
    FROM videos
    WHERE published_at <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
), weeks AS (
    SELECT channel_id,
        week - 7 * row_number() OVER (PARTITION BY channel_id ORDER BY week)::INT AS streak
    FROM (SELECT DISTINCT channel_id, week FROM uploads)
), streaks AS (
    SELECT channel_id, max(weeks) AS longest
    FROM (SELECT channel_id, count(*) AS weeks FROM weeks GROUP BY channel_id, streak)
    GROUP BY channel_id
)
SELECT channel_id, count(uploads.published_at) AS uploads,
    count(*) FILTER (uploads.published_at > TIMESTAMPTZ '2024-01-01 00:00:00Z') AS uploads_30d,
    max(uploads.published_at) AS last_upload_at,
    median(gap) / 3.6e9 AS median_gap_hours,
    coalesce(max(longest), 0)::INT AS longest_week_streak
FROM channel_stats
LEFT JOIN uploads USING (channel_id)
LEFT JOIN streaks USING (channel_id)
GROUP BY channel_id
