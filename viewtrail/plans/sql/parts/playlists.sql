-- The playlist id of each channel that has one, with its channel id as stored and stripped.
SELECT channel_id,
    regexp_replace(channel_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped_id,
    string_split(
        regexp_replace(uploads_playlist_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '='
    )[-1] AS playlist_id
FROM channel_stats
WHERE uploads_playlist_id <> ''
