-- Each video steps through its answers in order; `applies` tells whether it was due for one.
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT video_id, run_at, outcome, run_at + to_microseconds(wait) AS due_again, interval_hours,
        stored.id IS NOT NULL AS is_stored,
        row_number() OVER (PARTITION BY video_id ORDER BY run_at) AS step
    FROM @parts/poll_answers
    JOIN videos USING (video_id)
    JOIN @parts/cadence_steps
        ON epoch_us(run_at) - epoch_us(published_at) BETWEEN youngest AND oldest
    LEFT JOIN (SELECT id, video_id, scraped_at AS run_at FROM @parts/readings) AS stored
        USING (video_id, run_at)
    WHERE outcome <> 'rejected'
), states AS (
    SELECT video_id, status, last_polled_at, next_poll_at, current_interval_hours,
        0::BIGINT AS snapshots_added, 1::BIGINT AS step
    FROM videos
    UNION ALL
    SELECT video_id,
        if(applies AND outcome = 'deleted', 'deleted', status),
        if(applies, run_at, last_polled_at),
        if(applies, if(outcome = 'polled', due_again, NULL), next_poll_at),
        if(applies AND outcome = 'polled', interval_hours, current_interval_hours),
        snapshots_added + if(applies AND outcome = 'polled' AND NOT is_stored, 1, 0),
        step + 1
    FROM (
        SELECT *, status = 'active' AND next_poll_at <= run_at AS applies
        FROM states JOIN answers USING (video_id, step)
    )
)
SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY video_id)
