-- uses: drill_phases
SELECT well_info_id, well_name, hole_section, start_ts, end_ts,
       row_number() OVER (
           PARTITION BY well_info_id
           ORDER BY hole_section, start_ts NULLS LAST, end_ts NULLS LAST, well_name NULLS LAST) AS phase_no
FROM drill_phases
WHERE hole_section IN ('CURVE', 'LATERAL')
