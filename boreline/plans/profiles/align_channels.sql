-- uses: depth_profile
SELECT well_info_id, phase_mode, depth, wt_on_bit, rotary, rop FROM depth_profile
