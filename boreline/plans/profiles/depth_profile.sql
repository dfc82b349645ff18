-- uses: bin_edges, smoothed_samples
SELECT e.well_info_id, e.phase_mode, 90 * bin::DOUBLE AS depth,
       avg(wt_on_bit) AS wt_on_bit,
       avg(rotary) AS rotary,
       avg(diff_press) AS diff_press,
       avg(pressure) AS pressure,
       avg(pump_rate) AS pump_rate,
       avg(ctor) AS ctor,
       avg(rop) AS rop
FROM bin_edges e
LEFT JOIN smoothed_samples s
    ON s.well_info_id = e.well_info_id AND s.phase_mode = e.phase_mode
   AND top_md < hole_depth AND hole_depth <= bottom_md
GROUP BY ALL
