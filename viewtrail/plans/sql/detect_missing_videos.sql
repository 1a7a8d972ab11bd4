SELECT unnest(requested_ids) AS video_id, run_at FROM @parts/requests WHERE job = 'poll' AND good
EXCEPT
SELECT video_id, run_at FROM @flatten_video_stats
