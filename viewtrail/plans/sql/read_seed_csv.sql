WITH stripped AS (
    SELECT line_id, list_transform(
        fields, lambda field: regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ) AS f
    FROM @parts/csv_records
), judged AS (
    SELECT line_id, f[1] AS channel_id, f[2] AS channel_title, nullif(f[3], '') AS country,
        if(f[4] = '', 0, try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS BIGINT))
            AS subscriber_count,
        if(f[5] = '', 0, try_cast(regexp_extract(f[5], '^[+-]?\d+$') AS BIGINT)) AS total_views,
        nullif(f[6], '') AS uploads_playlist_id,
        CASE WHEN len(f) <> 6 THEN 'field_count'
            WHEN f[1] = '' THEN 'empty_id'
            WHEN (subscriber_count >= 0 AND total_views >= 0) IS NOT TRUE THEN 'bad_counter'
            WHEN length(f[1]) > 64 OR length(f[2]) > 255 OR length(f[3]) > 10 OR length(f[6]) > 64
            THEN 'too_long'
        END AS problem
    FROM stripped
)
SELECT * FROM judged WHERE problem IS NULL
UNION ALL BY NAME
SELECT line_id, problem FROM judged WHERE problem IS NOT NULL
