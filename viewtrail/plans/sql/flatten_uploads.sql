SELECT video_id, channel_id, playlist_added_at
FROM @latest_uploads JOIN @parts/playlists USING (playlist_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY channel_id DESC, position DESC) = 1
