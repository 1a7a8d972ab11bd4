SELECT request_id, unnest(range(1, 31))::INT AS day,
    unnest((SELECT list(views ORDER BY day) FROM @baseline_view_curve)) AS views
FROM planned_uploads
