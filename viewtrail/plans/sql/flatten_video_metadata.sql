SELECT * EXCLUDE (job) FROM @parts/video_lookups WHERE job = 'ingest'
