WITH admitted AS (
    SELECT video_id FROM @enrich_uploads
    WHERE length(video_id) <= 64 AND length(channel_id) <= 64 AND coalesce(length(title), 0) <= 255
        AND coalesce(length(category_id), 0) <= 16 AND coalesce(length(duration), 0) <= 32
), written AS (SELECT * FROM @ingest_channels SEMI JOIN admitted USING (video_id))
SELECT * FROM @parts/video_changes
