-- uses: depth_profile
SELECT well_info_id, phase_mode, depth, rop FROM depth_profile
