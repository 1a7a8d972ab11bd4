-- The three-step cadence: the ages that each step spans and its wait, in microseconds.
SELECT * FROM (VALUES
    ('5min', -9223372036854775808, 3600000000, 298800000, 0.08::DECIMAL(5, 2)),
    ('15min', 3600000001, 7200000000, 900000000, 0.25::DECIMAL(5, 2)),
    ('1h', 7200000001, 9223372036854775807, 3600000000, 1::DECIMAL(5, 2))
) AS steps (cadence, youngest, oldest, wait, interval_hours)
