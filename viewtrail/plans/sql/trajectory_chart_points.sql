WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at) - 1 AS number
    FROM @parts/readings
), wanted AS (
    SELECT video_id, (step + 1)::INT AS point,
        CASE WHEN readings <= 60 THEN step ELSE step * (readings - 1) // 59 END AS number
    FROM (
        SELECT video_id, count(*) AS readings, unnest(range(60)) AS step
        FROM numbered GROUP BY video_id
    )
)
SELECT video_id, point, scraped_at, view_count FROM wanted JOIN numbered USING (video_id, number)
