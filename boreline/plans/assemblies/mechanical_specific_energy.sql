-- uses: run_samples
SELECT s.well_uid, bha_id, md_start, md_end, well_info_id, 90 * floor(hole_depth / 90) AS depth_from, hole_size,
       count(*) AS sample_count,
       median(1000 * (wt_on_bit + 120 * pi() * rotary * ctor / rop) / (pi() * hole_size ** 2 / 4)) AS median_energy
FROM run_samples s
JOIN bha USING (bha_id)
WHERE isfinite(hole_size) AND hole_size > 0 AND rop > 0
  AND -999.25 NOT IN (hole_depth, rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary)
GROUP BY ALL
