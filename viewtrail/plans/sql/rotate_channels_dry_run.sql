WITH records AS (SELECT * FROM @read_seed_csv)
SELECT row_number() OVER (ORDER BY line_id)::INT AS position, channel_id, channel_title,
    count(*) OVER () AS valid_records,
    (SELECT count(problem) FROM records) AS invalid_records,
    (SELECT count(*) FROM channel_stats) AS channel_rows,
    (SELECT count(*) FROM videos) AS video_rows,
    (SELECT count(*) FROM view_timeseries) AS snapshot_rows
FROM records
WHERE problem IS NULL
QUALIFY position <= 5
