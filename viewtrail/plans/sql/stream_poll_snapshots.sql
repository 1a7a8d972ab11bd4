SELECT video_id, run_at AS scraped_at, channel_id,
    (epoch_us(run_at) - epoch_us(videos.published_at)) / 3.6e9 AS age_hours,
    view_count, like_count, comment_count
FROM @parts/items JOIN videos ON video_id = id
WHERE job = 'poll' AND list_contains(requested_ids, id)
    AND least(view_count, like_count, comment_count) >= 0
QUALIFY landing = max(landing) OVER (PARTITION BY id, run_at)
