-- uses: cast_channels
SELECT well_info_id, timepoint::DATE AS sample_date,
       CASE WHEN well_info_id NOT IN (SELECT well_info_id FROM well_info) THEN 'unknown_well'
            WHEN hole_depth IS NULL THEN 'no_depth'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count,
       sum(7 - list_count([rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary]))::BIGINT AS missing_values,
       min(timepoint) AS first_ts,
       max(timepoint) AS last_ts
FROM cast_channels
GROUP BY ALL
