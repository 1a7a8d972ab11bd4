WITH requests AS (
    SELECT *, list_transform(items, lambda item: json_extract_string(item, '$.id')) AS returned,
        len(list_filter(list_distinct(requested_ids), lambda id: NOT list_contains(returned, id)))
            AS missing
    FROM @parts/requests
)
SELECT job, run_at, endpoint, count(*) AS requests,
    count(*) FILTER (NOT good) AS failed_requests,
    sum(len(requested_ids))::BIGINT AS ids_requested,
    coalesce(sum(len(items)), 0)::BIGINT AS items_returned,
    CASE WHEN endpoint <> 'playlistItems' THEN coalesce(sum(missing) FILTER (good), 0)::BIGINT END
        AS ids_missing
FROM requests
GROUP BY job, run_at, endpoint
