WITH days AS (SELECT * FROM @daily_view_trajectory)
SELECT today.*, try(today.views - before.views) AS gain
FROM days AS today
LEFT JOIN days AS before ON before.video_id = today.video_id AND before.day = today.day - 1
