SELECT * FROM channel_stats
UNION ALL
SELECT * EXCLUDE (line_id)
FROM @parts/verbatim_seeds ANTI JOIN channel_stats USING (channel_id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY channel_id)
