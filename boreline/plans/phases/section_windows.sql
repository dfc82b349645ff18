-- uses: drill_phases
SELECT well_info_id, hole_section,
       min(start_ts) AS start_ts,
       max(coalesce(end_ts, TIMESTAMP '2024-03-01')) AS end_ts,
       count(end_ts) < count(*) AS is_open,
       count(*) AS phase_count
FROM drill_phases
WHERE start_ts IS NOT NULL AND NOT is_stale
GROUP BY ALL
