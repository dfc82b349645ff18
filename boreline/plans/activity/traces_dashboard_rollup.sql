-- uses: order_samples
SELECT well_info_id, time_bucket(INTERVAL 10 MINUTE, timepoint) AS interval_start,
       count(*) AS sample_count,
       count(*) FILTER (rsup = 1 AND rsub = 1) AS on_bottom_count,
       arg_max(hole_depth, sample_no) FILTER (hole_depth IS NOT NULL) AS end_depth,
       avg(rop) FILTER (rsup = 1 AND rsub = 1) AS rop,
       avg(diff_press) FILTER (rsup = 1 AND rsub = 1) AS diff_press,
       avg(pressure) FILTER (rsup = 1 AND rsub = 1) AS pressure,
       avg(pump_rate) FILTER (rsup = 1 AND rsub = 1) AS pump_rate,
       avg(ctor) FILTER (rsup = 1 AND rsub = 1) AS ctor,
       avg(wt_on_bit) FILTER (rsup = 1 AND rsub = 1) AS wt_on_bit,
       avg(rotary) FILTER (rsup = 1 AND rsub = 1) AS rotary
FROM order_samples
GROUP BY ALL
