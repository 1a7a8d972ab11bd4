WITH versions AS (
    SELECT * FROM (
        SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00Z' AS valid_from, true AS is_live
            FROM channel_stats
        UNION ALL BY NAME
        SELECT *, archived_at AS valid_from, false AS is_live FROM channel_stats_archive
    )
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, valid_from ORDER BY is_live DESC, archive_id DESC
    ) = 1
)
SELECT channel_id, valid_from, lead(valid_from) OVER in_time AS valid_to, is_live,
    channel_title, subscriber_count, total_views,
    subscriber_count - lag(subscriber_count) OVER in_time AS subscriber_gain,
    total_views - lag(total_views) OVER in_time AS view_gain
FROM versions
WINDOW in_time AS (PARTITION BY channel_id ORDER BY valid_from)
