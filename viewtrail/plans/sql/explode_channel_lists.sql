WITH pieces AS (
    SELECT list_id, unnest(string_split(channel_ids, ',')) AS piece,
        generate_subscripts(string_split(channel_ids, ','), 1) AS place
    FROM watch_lists
)
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY place)::INT AS position,
    regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS channel_id
FROM pieces
WHERE channel_id <> ''
