-- uses: window_samples
SELECT well_info_id, phase_mode, row_number() OVER whole AS sample_no, timepoint, hole_depth,
       CASE WHEN count(rop) OVER recent = 90 THEN avg(rop) OVER recent END AS rop,
       CASE WHEN count(diff_press) OVER recent = 90 THEN avg(diff_press) OVER recent END AS diff_press,
       CASE WHEN count(pressure) OVER recent = 90 THEN avg(pressure) OVER recent END AS pressure,
       CASE WHEN count(pump_rate) OVER recent = 90 THEN avg(pump_rate) OVER recent END AS pump_rate,
       CASE WHEN count(ctor) OVER recent = 90 THEN avg(ctor) OVER recent END AS ctor,
       CASE WHEN count(wt_on_bit) OVER recent = 90 THEN avg(wt_on_bit) OVER recent END AS wt_on_bit,
       CASE WHEN count(rotary) OVER recent = 90 THEN avg(rotary) OVER recent END AS rotary,
       trunc(first_value(hole_depth) OVER whole)::BIGINT AS depth_in,
       trunc(last_value(hole_depth) OVER whole)::BIGINT AS depth_out
FROM window_samples s
WHERE in_profile
WINDOW recent AS (PARTITION BY well_info_id, phase_mode ORDER BY s.sample_no ROWS 89 PRECEDING),
       whole AS (PARTITION BY well_info_id, phase_mode ORDER BY s.sample_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
