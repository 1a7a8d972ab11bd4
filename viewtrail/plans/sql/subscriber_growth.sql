WITH days AS (
    SELECT channel_id, (processed_at AT TIME ZONE 'UTC')::DATE AS report_date,
        subscriber_count, total_views
    FROM @parts/usable_messages
    WHERE subscriber_count >= 0 AND total_views >= 0
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, report_date ORDER BY processed_at DESC, message_id DESC
    ) = 1
)
SELECT *, lag(report_date) OVER by_date AS previous_date,
    subscriber_count - lag(subscriber_count) OVER by_date AS subscriber_gain,
    total_views - lag(total_views) OVER by_date AS view_gain,
    1e2 * subscriber_gain / nullif(subscriber_count - subscriber_gain, 0) AS growth_percent
FROM days
WINDOW by_date AS (PARTITION BY channel_id ORDER BY report_date)
