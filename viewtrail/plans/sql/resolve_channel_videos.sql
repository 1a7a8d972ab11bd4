WITH answers AS (
    SELECT endpoint, asked_id, position, item
    FROM @parts/last_responses JOIN @parts/items USING (job, endpoint, request_id)
    WHERE job = 'trends'
), playlists AS (
    SELECT asked_id AS channel_id,
        item ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id
    FROM answers
    WHERE endpoint = 'channels' AND position = 1
), pages AS (
    SELECT asked_id AS playlist_id, item ->> '$.contentDetails.videoId' AS video_id
    FROM answers
    WHERE endpoint = 'playlistItems' AND position <= 50
)
SELECT list_id, channel_id, playlist_id, video_id
FROM @explode_channel_lists JOIN playlists USING (channel_id) JOIN pages USING (playlist_id)
WHERE video_id <> ''
