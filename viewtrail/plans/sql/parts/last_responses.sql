-- For each job, endpoint and id, the last good response that asked for the id.
SELECT job, endpoint, asked_id, request_id
FROM (SELECT *, unnest(requested_ids) AS asked_id FROM @parts/requests WHERE good)
QUALIFY row_number() OVER (
    PARTITION BY job, endpoint, asked_id ORDER BY fetched_at DESC, request_id DESC
) = 1
