-- uses: filter_drill_phases
SELECT api, * EXCLUDE (api) FROM filter_drill_phases WHERE api IN (SELECT api FROM well_info)
