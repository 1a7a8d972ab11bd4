WITH admitted AS (
    SELECT channel_id FROM @flatten_channel_records
    WHERE length(channel_id) BETWEEN 1 AND 64 AND length(channel_title) <= 255
        AND length(country) <= 10 AND total_views >= 0 AND subscriber_count >= 0
        AND video_count BETWEEN 0 AND 2147483647
), written AS (SELECT * FROM @extract_channels_to_table SEMI JOIN admitted USING (channel_id))
SELECT * FROM @parts/channel_changes
