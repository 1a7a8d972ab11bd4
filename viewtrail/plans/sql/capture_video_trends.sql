SELECT video_id, channel_title, 'Data Science & AI' AS project_category, title, description,
    published_at, thumbnail_url, tags, category_id, live_broadcast_content,
    view_count, like_count, comment_count, duration, dimension, definition, caption,
    licensed_content, projection, topic_categories, upload_status, privacy_status,
    embeddable, public_stats_viewable, TIMESTAMPTZ '2024-01-31 00:00:00Z' AS captured_at
FROM @resolve_channel_videos JOIN @flatten_video_trends USING (video_id)
WHERE published_at IS NOT NULL AND least(view_count, like_count, comment_count) >= 0
    AND length(video_id) <= 64 AND length(channel_title) <= 255 AND length(projection) <= 20
    AND greatest(length(category_id), length(dimension), length(definition), length(caption)) <= 10
    AND greatest(
        length(live_broadcast_content), length(duration),
        length(upload_status), length(privacy_status)
    ) <= 50
