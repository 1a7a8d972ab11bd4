-- The compact label of every counter value in the channel and snapshot tables.
WITH numbers AS (
    SELECT unnest([subscriber_count, total_views, video_count]) AS number FROM channel_stats
    UNION
    SELECT view_count FROM view_timeseries
), scaled AS (
    SELECT number, list_filter(
        list_transform(
            [('K', 1000), ('M', 1000000), ('B', 1000000000), ('T', 1000000000000)],
            lambda unit: {
                suffix: unit[1],
                tenths: (20 * abs(number::HUGEINT) + unit[2]) // (2 * unit[2])
            }
        ),
        lambda form: form.tenths < 10000 OR form.suffix = 'T'
    )[1] AS form
    FROM numbers
)
SELECT number,
    CASE WHEN number BETWEEN -999 AND 999 THEN number::VARCHAR ELSE concat(
        CASE WHEN number < 0 THEN '-' END,
        form.tenths // 10, '.' || nullif(form.tenths % 10, 0), form.suffix
    ) END AS label
FROM scaled
