-- uses: drill_phases, label_well, depth_profile, best_24h_footage
WITH wanted AS (
    SELECT well_info_id, api, unnest(['int', 'cl']) AS phase_mode FROM well_info
), phases AS (
    SELECT well_info_id, CASE hole_section WHEN 'INTERMEDIATE' THEN 'int' ELSE 'cl' END AS phase_mode,
           count(*) AS phase_count, bool_or(is_stale) AS is_stale
    FROM drill_phases
    WHERE hole_section <> 'SURFACE'
    GROUP BY ALL
), profiles AS (
    SELECT well_info_id, phase_mode, count(*) AS bins FROM depth_profile GROUP BY ALL
)
SELECT well_info_id, phase_mode,
       CASE WHEN api IS NULL THEN 'no_api'
            WHEN phase_count IS NULL THEN 'no_phase'
            WHEN is_stale THEN 'stale'
            WHEN phase_mode = 'cl' AND phase_count = 1 THEN 'one_phase'
            WHEN label_well.sample_count IS NULL THEN 'no_samples'
            WHEN bins IS NULL THEN 'no_profile'
            ELSE 'ok' END AS outcome,
       coalesce(label_well.sample_count, 0) AS sample_count,
       coalesce(bins, 0) AS profile_bins,
       max_footage
FROM wanted
LEFT JOIN phases USING (well_info_id, phase_mode)
LEFT JOIN label_well USING (well_info_id, phase_mode)
LEFT JOIN profiles USING (well_info_id, phase_mode)
LEFT JOIN (SELECT * FROM best_24h_footage WHERE lag_rows = 86400) USING (well_info_id, phase_mode)
