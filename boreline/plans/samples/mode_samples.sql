-- uses: order_samples, phase_windows
SELECT s.* EXCLUDE (sample_no), phase_mode, well_name,
       row_number() OVER (PARTITION BY well_info_id, phase_mode ORDER BY s.sample_no) AS sample_no
FROM order_samples s
JOIN phase_windows USING (well_info_id)
WHERE start_ts < timepoint AND timepoint < end_ts AND hole_depth IS NOT NULL
