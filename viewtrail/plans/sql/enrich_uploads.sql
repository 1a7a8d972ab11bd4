SELECT video_id, stripped_id AS channel_id,
    coalesce(published_at, playlist_added_at) AS published_at,
    title, description, thumbnail_url, tags, category_id, duration
FROM @flatten_uploads
JOIN @parts/playlists USING (channel_id)
LEFT JOIN @flatten_video_metadata USING (video_id)
