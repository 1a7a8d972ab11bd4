-- Each video's distinct normalized tags.
SELECT DISTINCT video_id, channel_id,
    lower(regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS tag
FROM (SELECT video_id, channel_id, unnest(tags) AS raw FROM videos)
WHERE tag <> ''
