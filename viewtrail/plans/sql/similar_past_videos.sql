WITH planned AS (
    SELECT request_id, list_distinct(regexp_extract_all(lower(title), '[\pL\pM\p{Nd}]+')) AS words
    FROM planned_uploads
), past AS (
    SELECT video_id, views_7d,
        list_distinct(regexp_extract_all(lower(title), '[\pL\pM\p{Nd}]+')) AS words
    FROM @parts/first_weeks
), pairs AS (
    SELECT request_id, video_id, views_7d, count(*) / (wanted + offered - count(*)) AS similarity
    FROM (SELECT request_id, len(words) AS wanted, unnest(words) AS word FROM planned)
    JOIN (SELECT video_id, views_7d, len(words) AS offered, unnest(words) AS word FROM past)
        USING (word)
    GROUP BY request_id, video_id, views_7d, wanted, offered
)
SELECT request_id, video_id,
    row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, video_id)::INT AS position,
    similarity, views_7d
FROM pairs
WHERE similarity >= 0.4
QUALIFY position <= 5
