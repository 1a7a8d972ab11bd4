WITH admitted AS (
    SELECT video_id FROM @flatten_uploads WHERE length(video_id) <= 64 AND length(channel_id) <= 64
), written AS (SELECT * FROM @ingest_channels_queue_only SEMI JOIN admitted USING (video_id))
SELECT * FROM @parts/video_changes
