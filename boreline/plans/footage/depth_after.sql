-- uses: mode_samples
SELECT well_info_id, phase_mode, sample_no, hole_depth,
       coalesce(lead(hole_depth, 86400) OVER along, arg_max(hole_depth, sample_no) OVER whole) AS depth_after_86400,
       coalesce(lead(hole_depth, 120) OVER along, arg_max(hole_depth, sample_no) OVER whole) AS depth_after_120
FROM mode_samples
WINDOW along AS (PARTITION BY well_info_id, phase_mode ORDER BY sample_no),
       whole AS (PARTITION BY well_info_id, phase_mode)
