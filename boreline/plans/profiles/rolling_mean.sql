-- uses: smoothed_samples
SELECT well_info_id, phase_mode, sample_no, hole_depth, rop FROM smoothed_samples
