-- uses: drill_phases
SELECT well_info_id, well_name, hole_section, start_ts, end_ts
FROM drill_phases
WHERE hole_section = 'INTERMEDIATE'
QUALIFY row_number() OVER (
    PARTITION BY well_info_id ORDER BY start_ts NULLS LAST, end_ts NULLS LAST, well_name NULLS LAST) = 1
