SELECT table_name, owner_id, outcome, count(*) AS row_count, max(moment) AS last_at,
    sum(views)::BIGINT AS view_sum
FROM @parts/import_outcomes
GROUP BY ALL
