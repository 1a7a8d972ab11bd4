WITH days AS (
    SELECT channel_id, (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date,
        count(DISTINCT video_id) AS videos, coalesce(sum(view_gain), 0)::BIGINT AS view_gain
    FROM @parts/readings
    JOIN videos USING (video_id)
    LEFT JOIN @snapshot_velocity USING (video_id, scraped_at)
    GROUP BY ALL
)
SELECT *, sum(view_gain) OVER (
    PARTITION BY channel_id ORDER BY scrape_date RANGE INTERVAL 6 DAY PRECEDING
)::BIGINT AS view_gain_7d
FROM days
