-- uses: smoothed_samples
SELECT DISTINCT well_info_id, phase_mode, depth_in, depth_out FROM smoothed_samples
