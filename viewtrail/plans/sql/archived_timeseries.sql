SELECT archive_id, video_id, scraped_at, view_count, like_count, comment_count,
    row_number() OVER (PARTITION BY video_id ORDER BY scraped_at, archive_id) AS position
FROM view_timeseries_archive
