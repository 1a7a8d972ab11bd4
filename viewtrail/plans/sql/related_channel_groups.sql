WITH RECURSIVE rare AS (
    SELECT *
    FROM (SELECT DISTINCT channel_id, tag FROM @parts/video_tags
        JOIN channel_stats USING (channel_id))
    QUALIFY count(*) OVER (PARTITION BY tag) <= 10
), linked AS (
    SELECT one.channel_id, other.channel_id AS partner
    FROM rare AS one JOIN rare AS other
        ON one.tag = other.tag AND one.channel_id <> other.channel_id
    GROUP BY ALL
    HAVING count(*) >= 2
), reached (channel_id, origin) AS (
    SELECT channel_id, channel_id FROM channel_stats
    UNION
    SELECT partner, origin FROM reached JOIN linked USING (channel_id) WHERE origin < partner
), grouped AS (
    SELECT channel_id, min(origin) AS group_id FROM reached GROUP BY channel_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.channel_id = grouped.channel_id) AS links
FROM grouped
