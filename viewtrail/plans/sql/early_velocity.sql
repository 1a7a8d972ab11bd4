WITH segments AS (
    SELECT video_id, channel_id, epoch_us(scraped_at) - epoch_us(published_at) AS age, view_count,
        lead(age) OVER in_time AS next_age, lead(view_count) OVER in_time AS next_count
    FROM videos JOIN @parts/readings USING (video_id)
    WINDOW in_time AS (PARTITION BY video_id ORDER BY scraped_at)
), estimates AS (
    SELECT video_id, channel_id, hours, hours * 3600000000 AS moment,
        CASE WHEN age = moment THEN view_count
            WHEN age < moment AND moment < next_age
            THEN view_count + (next_count - view_count) * ((moment - age) / (next_age - age))
        END AS views
    FROM (SELECT *, unnest([1, 2, 24]) AS hours FROM segments)
)
SELECT video_id, channel_id,
    max(views) FILTER (hours = 1) AS views_1h,
    max(views) FILTER (hours = 2) AS views_2h,
    max(views) FILTER (hours = 24) AS views_24h
FROM estimates
GROUP BY ALL
