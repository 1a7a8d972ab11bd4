SELECT channel_id, uploads_playlist_id, row_number() OVER (ORDER BY channel_id) AS position
FROM channel_stats
WHERE uploads_playlist_id <> ''
