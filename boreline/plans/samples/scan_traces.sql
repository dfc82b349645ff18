SELECT well_info_id, timepoint, hole_depth, rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary,
       rsup, rsub, loaded_at
FROM traces
