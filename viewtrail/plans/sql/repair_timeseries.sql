WITH mended AS (
    SELECT *,
        coalesce(arg_max(view_count, scraped_at) FILTER (view_count > 0) OVER so_far, 0) AS views,
        coalesce(arg_max(like_count, scraped_at) FILTER (like_count > 0) OVER so_far, 0) AS likes,
        coalesce(arg_max(comment_count, scraped_at) FILTER (comment_count > 0) OVER so_far, 0)
            AS comments
    FROM @parts/readings
    WINDOW so_far AS (PARTITION BY video_id ORDER BY scraped_at)
)
SELECT id, video_id, scraped_at, views AS view_count, likes AS like_count, comments AS comment_count,
    (views != mended.view_count)::INT + (likes != mended.like_count)::INT
        + (comments != mended.comment_count)::INT AS repaired
FROM mended
