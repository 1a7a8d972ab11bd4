WITH points AS (
    SELECT video_id, last_scraped_at AS scraped_at, epoch_us(last_scraped_at) AS moment,
        max(view_count) OVER (PARTITION BY video_id ORDER BY scrape_date) AS level
    FROM @incremental_daily_rollup
), changes AS (
    SELECT video_id, scraped_at,
        level - lag(level) OVER in_time AS view_gain,
        moment - lag(moment) OVER in_time AS span,
        lag(level) OVER in_time - lag(level, 4) OVER in_time AS prior_gain,
        lag(moment) OVER in_time - lag(moment, 4) OVER in_time AS prior_span
    FROM points
    WINDOW in_time AS (PARTITION BY video_id ORDER BY moment)
)
SELECT video_id, scraped_at, view_gain,
    view_gain / (span / 3.6e9) AS views_per_hour,
    prior_gain / (prior_span / 3.6e9) AS prior_per_hour
FROM changes
WHERE view_gain >= 100 AND view_gain::HUGEINT * prior_span > 3 * prior_gain::HUGEINT * span
