-- uses: mode_samples
SELECT well_info_id, phase_mode, sample_no, timepoint, hole_depth,
       hole_depth - lag(hole_depth, 86400) OVER along AS progress_day,
       hole_depth - lag(hole_depth, 120) OVER along AS progress_short
FROM mode_samples
WINDOW along AS (PARTITION BY well_info_id, phase_mode ORDER BY sample_no)
