SELECT stripped_id AS channel_id, playlist_id FROM @parts/playlists
