WITH gaps AS (
    SELECT video_id, scraped_at, cadence, epoch_us(scraped_at) - epoch_us(previous_at) AS gap,
        gap - wait > 300000000 AS overdue
    FROM @snapshot_velocity
    JOIN videos USING (video_id)
    JOIN @parts/cadence_steps
        ON epoch_us(previous_at) - epoch_us(published_at) BETWEEN youngest AND oldest
)
SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date, cadence, count(*) AS gaps,
    count(*) FILTER (overdue) AS overdue_gaps,
    count(DISTINCT video_id) FILTER (overdue) AS overdue_videos,
    avg(gap) / 1e6 AS mean_gap_seconds, max(gap) / 1e6 AS max_gap_seconds
FROM gaps
GROUP BY ALL
