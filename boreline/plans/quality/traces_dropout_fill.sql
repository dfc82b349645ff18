-- uses: order_samples
WITH sourced AS (
    SELECT *,
           last_value(CASE WHEN rop <> -999.25 THEN (timepoint, rop) END IGNORE NULLS) OVER along
               AS good_rop,
           last_value(CASE WHEN diff_press <> -999.25 THEN (timepoint, diff_press) END IGNORE NULLS) OVER along
               AS good_diff_press,
           last_value(CASE WHEN pressure <> -999.25 THEN (timepoint, pressure) END IGNORE NULLS) OVER along
               AS good_pressure,
           last_value(CASE WHEN pump_rate <> -999.25 THEN (timepoint, pump_rate) END IGNORE NULLS) OVER along
               AS good_pump_rate,
           last_value(CASE WHEN ctor <> -999.25 THEN (timepoint, ctor) END IGNORE NULLS) OVER along
               AS good_ctor,
           last_value(CASE WHEN wt_on_bit <> -999.25 THEN (timepoint, wt_on_bit) END IGNORE NULLS) OVER along
               AS good_wt_on_bit,
           last_value(CASE WHEN rotary <> -999.25 THEN (timepoint, rotary) END IGNORE NULLS) OVER along
               AS good_rotary
    FROM order_samples
    WINDOW along AS (PARTITION BY well_info_id ORDER BY sample_no)
), filled AS (
    SELECT well_info_id, sample_no, timepoint, hole_depth,
           CASE WHEN good_rop[1] >= timepoint - INTERVAL 900 SECOND THEN good_rop[2] END AS rop,
           CASE WHEN good_diff_press[1] >= timepoint - INTERVAL 900 SECOND THEN good_diff_press[2] END AS diff_press,
           CASE WHEN good_pressure[1] >= timepoint - INTERVAL 900 SECOND THEN good_pressure[2] END AS pressure,
           CASE WHEN good_pump_rate[1] >= timepoint - INTERVAL 900 SECOND THEN good_pump_rate[2] END AS pump_rate,
           CASE WHEN good_ctor[1] >= timepoint - INTERVAL 900 SECOND THEN good_ctor[2] END AS ctor,
           CASE WHEN good_wt_on_bit[1] >= timepoint - INTERVAL 900 SECOND THEN good_wt_on_bit[2] END AS wt_on_bit,
           CASE WHEN good_rotary[1] >= timepoint - INTERVAL 900 SECOND THEN good_rotary[2] END AS rotary,
           len(list_filter([rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary], lambda v: v <> -999.25))
               AS good_count
    FROM sourced
)
SELECT * EXCLUDE (good_count),
       (list_count([rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary]) - good_count)::INTEGER
           AS filled_count
FROM filled
