SELECT *,
    row_number() OVER (PARTITION BY channel_id ORDER BY archived_at DESC, archive_id) AS position
FROM videos_archive
