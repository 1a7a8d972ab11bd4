SELECT channel_id, category_id AS tier_category
FROM videos
WHERE category_id IS NOT NULL
GROUP BY channel_id, category_id
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, category_id) = 1
