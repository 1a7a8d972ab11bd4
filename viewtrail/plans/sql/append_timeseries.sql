WITH polled AS (
    SELECT video_id, last_polled_at AS scraped_at, view_count, like_count, comment_count
    FROM @collect_timeseries
    WHERE outcome = 'polled'
)
SELECT (SELECT greatest(max(id), 0) FROM view_timeseries) + row_number() OVER (ORDER BY video_id)
    AS id, *
FROM polled ANTI JOIN view_timeseries USING (video_id, scraped_at)
