SELECT video_id, channel_id, views_7d,
    (count(*) OVER earlier)::INT AS peers,
    median(views_7d) OVER earlier AS usual_views,
    CASE WHEN usual_views > 0 THEN views_7d / usual_views END AS lift,
    coalesce(peers >= 3 AND lift >= 3, false) AS is_breakout
FROM @parts/first_weeks
WINDOW earlier AS (
    PARTITION BY channel_id ORDER BY published_at, video_id
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
