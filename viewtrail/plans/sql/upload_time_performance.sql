SELECT isodow(published_at AT TIME ZONE 'UTC')::INT AS publish_weekday,
    hour(published_at AT TIME ZONE 'UTC')::INT AS publish_hour,
    count(*) AS videos, count(DISTINCT channel_id) AS channels,
    median(views_7d) AS median_views, avg(views_7d) AS mean_views
FROM @parts/first_weeks
GROUP BY ALL
