-- The size tiers with the subscriber counts that they span.
SELECT * FROM (VALUES
    ('Mega (1M+)', 'mega-1m', 1000000, 9223372036854775807),
    ('Large (100K–1M)', 'large-100k1m', 100000, 999999),
    ('Mid (10K–100K)', 'mid-10k100k', 10000, 99999),
    ('Small (1K–10K)', 'small-1k10k', 1000, 9999),
    ('Micro (<1K)', 'micro-1k', -9223372036854775808, 999)
) AS tiers (size_tier, tier_slug, fewest, most)
