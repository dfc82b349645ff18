-- uses: mode_samples
SELECT well_info_id, phase_mode, sample_no, well_name, timepoint, hole_depth,
       rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary,
       coalesce(rsup = 1 AND rsub = 1 AND (phase_mode = 'int' OR diff_press > 100), false) AS in_profile
FROM mode_samples
