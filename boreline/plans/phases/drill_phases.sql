-- uses: filter_drill_phases
SELECT well_info_id, api, w.well_name AS catalog_name, p.well_name, idrec, hole_section, start_ts, end_ts, spud,
       coalesce(start_ts < spud - INTERVAL 24 HOUR, false) AS is_stale
FROM well_info w
JOIN filter_drill_phases p USING (api)
