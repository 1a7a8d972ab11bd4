-- Every video is followed from poll to poll, in microseconds since the first run.
WITH RECURSIVE polls (published, moment) AS (
    SELECT epoch_us(published_at) - start,
        greatest(ceil((epoch_us(next_poll_at) - start) / 3e8), 0)::BIGINT * 300000000
    FROM (SELECT *, epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00Z') AS start FROM videos)
    WHERE status = 'active' AND next_poll_at IS NOT NULL
    UNION ALL
    SELECT published, ceil((moment + wait) / 3e8)::BIGINT * 300000000
    FROM polls JOIN @parts/cadence_steps ON moment - published BETWEEN youngest AND oldest
    WHERE moment < 86400000000
), runs AS (
    SELECT TIMESTAMPTZ '2024-01-31 00:00:00Z' + to_minutes(5 * run) AS run_at,
        count(moment) AS due_videos, (count(moment) + 49) // 50 AS requests
    FROM range(288) AS planned (run) LEFT JOIN polls ON moment = run * 300000000
    GROUP BY run
)
SELECT *, sum(requests) OVER (ORDER BY run_at)::BIGINT AS units_so_far,
    (units_so_far + 9999) // 10000 AS keys_needed
FROM runs
