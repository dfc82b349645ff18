SELECT well_info_id, timepoint,
       CASE WHEN isfinite(hole_depth) THEN hole_depth END AS hole_depth,
       CASE WHEN isfinite(rop) THEN rop END AS rop,
       CASE WHEN isfinite(diff_press) THEN diff_press END AS diff_press,
       CASE WHEN isfinite(pressure) THEN pressure END AS pressure,
       CASE WHEN isfinite(pump_rate) THEN pump_rate END AS pump_rate,
       CASE WHEN isfinite(ctor) THEN ctor END AS ctor,
       CASE WHEN isfinite(wt_on_bit) THEN wt_on_bit END AS wt_on_bit,
       CASE WHEN isfinite(rotary) THEN rotary END AS rotary,
       CASE WHEN isfinite(rsup) THEN rsup END AS rsup,
       CASE WHEN isfinite(rsub) THEN rsub END AS rsub,
       loaded_at
FROM traces
