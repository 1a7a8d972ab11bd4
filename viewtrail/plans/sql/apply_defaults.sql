SELECT * EXCLUDE (line_id) FROM @parts/verbatim_seeds
