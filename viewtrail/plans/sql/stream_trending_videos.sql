SELECT scrape_date,
    row_number() OVER (PARTITION BY scrape_date ORDER BY view_gain DESC, video_id)::INT AS position,
    video_id, views, view_gain
FROM (
    SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date, video_id,
        arg_max(view_count, scraped_at) AS views,
        views - arg_min(view_count, scraped_at) AS view_gain
    FROM @parts/readings
    GROUP BY scrape_date, video_id
)
WHERE view_gain > 0
QUALIFY position <= 10
