-- uses: order_samples, section_windows
SELECT s.*, hole_section,
       rsup = 1 AND rsub = 1 AS on_bottom,
       -999.25 NOT IN (hole_depth, rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary) AS is_clean
FROM order_samples s
JOIN section_windows USING (well_info_id)
WHERE start_ts < timepoint AND timepoint < end_ts
