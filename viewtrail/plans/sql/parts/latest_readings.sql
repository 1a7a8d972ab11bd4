-- Each video's last snapshot.
SELECT *, count(*) OVER (PARTITION BY video_id) AS snapshots FROM view_timeseries
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY scraped_at DESC, id DESC) = 1
