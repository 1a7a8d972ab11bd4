SELECT video_id, scraped_at, lag(scraped_at) OVER in_time AS previous_at,
    view_count - lag(view_count) OVER in_time AS view_gain,
    like_count - lag(like_count) OVER in_time AS like_gain,
    comment_count - lag(comment_count) OVER in_time AS comment_gain,
    view_gain / ((epoch_us(scraped_at) - epoch_us(previous_at)) / 3.6e9) AS views_per_hour,
    view_gain < 0 OR like_gain < 0 OR comment_gain < 0 AS counter_fell
FROM @parts/readings
WINDOW in_time AS (PARTITION BY video_id ORDER BY scraped_at)
QUALIFY previous_at IS NOT NULL
