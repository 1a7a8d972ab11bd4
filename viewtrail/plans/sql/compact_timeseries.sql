SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date, count(*) AS rows_before,
    count(*) FILTER (is_kept) AS rows_after, count(DISTINCT video_id) AS videos,
    (sum(view_count) FILTER (is_kept))::BIGINT AS view_sum
FROM (SELECT *, id IN (SELECT id FROM @parts/readings) AS is_kept FROM view_timeseries)
GROUP BY ALL
