SELECT video_id, milestone::BIGINT AS milestone, min(scraped_at) AS reached_at,
    (epoch_us(reached_at) - epoch_us(published_at)) / 3.6e9 AS hours_to_reach
FROM (SELECT *, unnest([1000, 10000, 100000, 1000000]) AS milestone FROM view_timeseries)
JOIN videos USING (video_id)
WHERE view_count >= milestone
GROUP BY video_id, milestone, published_at
