-- uses: run_samples
SELECT well_uid, bha_id, md_start, md_end, well_info_id,
       count(*) AS sample_count,
       min(timepoint) AS first_ts,
       max(timepoint) AS last_ts,
       avg(rop) AS rop,
       avg(diff_press) AS diff_press,
       avg(pressure) AS pressure,
       avg(pump_rate) AS pump_rate,
       avg(ctor) AS ctor,
       avg(wt_on_bit) AS wt_on_bit,
       avg(rotary) AS rotary
FROM run_samples
GROUP BY ALL
