SELECT channel_id, coalesce(videos, 0) AS videos_removed,
    coalesce(snapshots, 0) AS snapshots_removed
FROM channel_stats LEFT JOIN @parts/channel_holdings USING (channel_id)
WHERE uploads_playlist_id IS NULL OR uploads_playlist_id = ''
