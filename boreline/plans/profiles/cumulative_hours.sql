-- uses: hours_per_bin
SELECT well_info_id, phase_mode, depth, rop,
       CASE WHEN rop IS NOT NULL AND NOT bool_or(rop = 0) OVER above THEN sum(hours) OVER above END AS cum_hours,
       rop IS NOT NULL AND bool_or(rop = 0) OVER above AS is_infinite
FROM hours_per_bin
WINDOW above AS (PARTITION BY well_info_id, phase_mode ORDER BY depth)
