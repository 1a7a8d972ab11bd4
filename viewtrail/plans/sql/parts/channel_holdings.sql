-- How many videos each channel id has, and how many snapshots those have.
SELECT channel_id, count(DISTINCT video_id) AS videos, count(id) AS snapshots
FROM videos LEFT JOIN view_timeseries USING (video_id)
GROUP BY channel_id
