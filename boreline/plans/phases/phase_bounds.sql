-- uses: drop_stale_phases
WITH ordered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY well_info_id, phase_mode
                  ORDER BY hole_section, start_ts NULLS LAST, end_ts NULLS LAST, well_name NULLS LAST) AS place
    FROM drop_stale_phases
)
SELECT well_info_id, phase_mode, opening.well_name, opening.start_ts, closing.end_ts
FROM ordered opening
JOIN ordered closing USING (well_info_id, phase_mode)
WHERE opening.place = 1 AND closing.place = CASE phase_mode WHEN 'int' THEN 1 ELSE 2 END
