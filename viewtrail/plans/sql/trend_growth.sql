WITH gains AS (
    SELECT *, view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY captured_at) AS gain
    FROM @parts/captures
    WHERE view_count IS NOT NULL
), topics AS (
    SELECT DISTINCT id, captured_at, view_count, gain, string_split(url, '/')[-1] AS topic
    FROM (SELECT *, unnest(topic_categories) AS url FROM gains)
)
SELECT topic, captured_at, count(*) AS videos, sum(view_count)::BIGINT AS views,
    coalesce(sum(gain), 0)::BIGINT AS view_gain,
    row_number() OVER (PARTITION BY captured_at ORDER BY view_gain DESC, topic)::INT AS position
FROM topics
WHERE topic <> ''
GROUP BY topic, captured_at
