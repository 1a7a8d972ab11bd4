-- One snapshot per video and moment.
SELECT * FROM view_timeseries
QUALIFY id = max(id) OVER (PARTITION BY video_id, scraped_at)
