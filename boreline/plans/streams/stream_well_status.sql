-- uses: order_samples
SELECT well_info_id, well_name, timepoint AS last_ts, hole_depth, rop, rsup, rsub,
       max(hole_depth) OVER well AS max_depth,
       max(timepoint) FILTER (rsup = 1 AND rsub = 1) OVER well AS last_on_bottom_ts,
       count(*) OVER well AS sample_count
FROM order_samples
LEFT JOIN well_info USING (well_info_id)
WINDOW well AS (PARTITION BY well_info_id)
QUALIFY sample_no = sample_count
