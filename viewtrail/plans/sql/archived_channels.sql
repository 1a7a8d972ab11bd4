SELECT *, row_number() OVER (ORDER BY archived_at DESC, archive_id) AS position
FROM channel_stats_archive
