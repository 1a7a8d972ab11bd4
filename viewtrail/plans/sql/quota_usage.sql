WITH requests AS (
    SELECT *, http_status = 403
        AND regexp_matches(body, 'quotaExceeded|dailyLimitExceeded|rateLimitExceeded', 'i')
            AS refused
    FROM @parts/requests
)
SELECT coalesce(key_label, '') AS key_label,
    (fetched_at AT TIME ZONE 'America/Los_Angeles')::DATE AS quota_date,
    count(*) AS units, count(*) / 10000 AS quota_share,
    count(*) FILTER (refused) AS quota_errors,
    min(fetched_at) FILTER (refused) AS first_quota_error_at
FROM requests
GROUP BY 1, 2
