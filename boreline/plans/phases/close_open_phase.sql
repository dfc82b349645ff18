-- uses: drill_phases
SELECT well_info_id, well_name, hole_section, start_ts, coalesce(end_ts, TIMESTAMP '2024-03-01') AS end_ts
FROM drill_phases
