-- uses: depth_profile, intermediate_windows
SELECT well_info_id, depth, wt_on_bit, rotary, rop, well_name
FROM depth_profile
JOIN intermediate_windows USING (well_info_id)
WHERE phase_mode = 'int'
