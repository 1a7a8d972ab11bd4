WITH lengths AS (
    SELECT video_id, category_id,
        regexp_extract(
            duration, '^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$', ['d', 'h', 'm', 's']
        ) AS part,
        nullif(
            concat('0', part['d'])::DOUBLE * 86400 + concat('0', part['h'])::DOUBLE * 3600
                + concat('0', part['m'])::DOUBLE * 60 + concat('0', part['s'])::DOUBLE,
            0
        ) AS seconds
    FROM videos
)
SELECT coalesce(category_id, '') AS category_id,
    CASE WHEN seconds <= 60 THEN 'short' WHEN seconds <= 1200 THEN 'medium'
        WHEN seconds > 1200 THEN 'long' ELSE 'unknown' END AS length_band,
    count(*) AS videos, avg(seconds) AS mean_seconds,
    sum(view_count)::BIGINT AS views, sum(like_count)::BIGINT AS likes,
    CASE WHEN views > 0 THEN likes / views ELSE 0 END AS like_rate
FROM lengths JOIN @parts/latest_readings USING (video_id)
GROUP BY 1, 2
