SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at, id) AS position
FROM view_timeseries
