SELECT id, video_id, channel_id, status,
    strftime(published_at AT TIME ZONE 'UTC' + INTERVAL 330 MINUTE, '%b %-d, %Y, %I:%M %p')
        AS published_label,
    strftime(scraped_at AT TIME ZONE 'UTC' + INTERVAL 330 MINUTE, '%b %-d, %Y, %I:%M %p')
        AS scraped_label,
    label AS views_label
FROM view_timeseries
JOIN videos USING (video_id)
JOIN @parts/compact_numbers ON number = view_count
