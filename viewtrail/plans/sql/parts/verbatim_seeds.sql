-- The CSV records that keep the limits without cleaning, as channel rows.
SELECT line_id, f[1] AS channel_id, f[2] AS channel_title, NULL::VARCHAR AS channel_description,
    NULL::TIMESTAMPTZ AS published_at, nullif(f[3], '') AS country,
    try_cast(regexp_extract(f[5], '^\s*[+-]?\d+\s*$') AS BIGINT) AS total_views,
    try_cast(regexp_extract(f[4], '^\s*[+-]?\d+\s*$') AS BIGINT) AS subscriber_count,
    0 AS video_count,
    TIMESTAMPTZ '2024-01-31 00:00:00Z' AS processed_at, processed_at AS created_at,
    NULL::VARCHAR AS title, NULL::VARCHAR AS tier_category, nullif(f[6], '') AS uploads_playlist_id,
    NULL::TIMESTAMPTZ AS last_checked_at
FROM (SELECT line_id, fields AS f FROM @parts/csv_records)
WHERE len(f) = 6 AND length(f[1]) BETWEEN 1 AND 64 AND length(f[2]) BETWEEN 1 AND 255
    AND length(f[3]) <= 10 AND length(f[6]) <= 64 AND subscriber_count >= 0 AND total_views >= 0
