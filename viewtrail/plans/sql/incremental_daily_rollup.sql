SELECT video_id, (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date,
    count(*) OVER (PARTITION BY video_id, scrape_date) AS snapshots,
    scraped_at AS last_scraped_at, view_count, like_count, comment_count
FROM view_timeseries
QUALIFY row_number() OVER (PARTITION BY video_id, scrape_date ORDER BY scraped_at DESC, id DESC) = 1
