WITH accepted AS (
    SELECT * FROM @parts/usable_messages
    JOIN @parts/size_tiers ON subscriber_count BETWEEN greatest(fewest, 0) AND most
    QUALIFY (processed_at <= max(processed_at) OVER (
        PARTITION BY channel_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT channel_id, processed_at, subscriber_count,
    lag(size_tier) OVER (PARTITION BY channel_id ORDER BY arrival) AS old_tier,
    size_tier AS new_tier
FROM accepted
QUALIFY old_tier <> new_tier
