-- uses: smoothed_samples
SELECT * EXCLUDE (phase_mode, depth_in, depth_out) FROM smoothed_samples WHERE phase_mode = 'cl'
