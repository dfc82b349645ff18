-- uses: filter_drill_phases
SELECT p.api, w.well_info_id, w.well_name AS catalog_name, w.spud, p.* EXCLUDE (api)
FROM well_info w
RIGHT JOIN filter_drill_phases p ON w.api = p.api
