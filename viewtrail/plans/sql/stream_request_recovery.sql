WITH requests AS (SELECT * FROM @parts/requests)
SELECT failed.request_id, failed.job, failed.http_status, failed.fetched_at AS failed_at,
    retry.request_id AS retry_request_id, retry.fetched_at AS recovered_at
FROM requests AS failed
LEFT JOIN requests AS retry ON retry.good
    AND (retry.job, retry.run_at, retry.endpoint, retry.requested_ids)
        IS NOT DISTINCT FROM (failed.job, failed.run_at, failed.endpoint, failed.requested_ids)
    AND retry.fetched_at > failed.fetched_at
    AND retry.fetched_at <= failed.fetched_at + INTERVAL 5 MINUTE
WHERE NOT failed.good
QUALIFY row_number() OVER (
    PARTITION BY failed.request_id ORDER BY retry.fetched_at, retry.request_id
) = 1
