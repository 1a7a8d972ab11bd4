SELECT id AS video_id, run_at, view_count, like_count, comment_count
FROM @parts/items
WHERE job = 'poll' AND list_contains(requested_ids, id)
QUALIFY landing = max(landing) OVER (PARTITION BY id, run_at)
