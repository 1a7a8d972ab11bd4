SELECT video_id,
    CASE WHEN job IS NULL THEN 'failed'
        WHEN length(found.title) > 255 OR length(found.category_id) > 16
            OR length(found.duration) > 32 THEN 'rejected'
        ELSE 'updated' END AS outcome
FROM videos
LEFT JOIN (SELECT * FROM @parts/video_lookups WHERE job = 'backfill') AS found USING (video_id)
WHERE videos.title IS NULL
