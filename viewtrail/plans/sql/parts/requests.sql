-- Each request once, with its items if the response is good.
SELECT *, CASE WHEN good THEN json_extract(body, '$.items[*]') END AS items
FROM (
    SELECT DISTINCT *,
        coalesce(http_status = 200 AND try(json_type(body)) = 'OBJECT', false) AS good
    FROM api_responses
)
