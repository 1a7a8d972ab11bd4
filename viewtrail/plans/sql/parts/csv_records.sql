-- Each CSV record as a list of fields.
SELECT line_id,
    list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
FROM channel_csv_lines
WHERE csv_text
    <> 'channel_id,channel_title,country,subscriber_count,total_views,uploads_playlist_id'
