SELECT video_id, outcome, title, description, thumbnail_url, tags, category_id, duration
FROM @backfill_outcomes JOIN @apply_video_metadata USING (video_id)
