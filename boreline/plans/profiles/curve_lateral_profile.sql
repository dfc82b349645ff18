-- uses: depth_profile, cumulative_hours, curve_lateral_windows
SELECT p.* EXCLUDE (phase_mode), cum_hours, is_infinite, well_name
FROM depth_profile p
JOIN cumulative_hours USING (well_info_id, phase_mode, depth)
JOIN curve_lateral_windows USING (well_info_id)
WHERE phase_mode = 'cl'
