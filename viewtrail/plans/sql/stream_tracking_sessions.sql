WITH marked AS (
    SELECT *, epoch_us(scraped_at) - lag(epoch_us(scraped_at)) OVER in_time > 86400000000 AS opens
    FROM view_timeseries
    WINDOW in_time AS (PARTITION BY video_id ORDER BY scraped_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY video_id ORDER BY scraped_at) AS session
    FROM marked
)
SELECT video_id, min(scraped_at) AS first_at, max(scraped_at) AS last_at,
    count(*) AS snapshots, max(view_count) AS max_views
FROM numbered
GROUP BY video_id, session
