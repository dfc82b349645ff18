-- uses: drill_phases
SELECT well_info_id, well_name, hole_section, start_ts, end_ts,
       CASE hole_section WHEN 'INTERMEDIATE' THEN 'int' ELSE 'cl' END AS phase_mode
FROM drill_phases
WHERE hole_section <> 'SURFACE'
QUALIFY NOT bool_or(is_stale) OVER (PARTITION BY well_info_id, hole_section = 'INTERMEDIATE')
