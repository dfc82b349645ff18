-- uses: top_recent_runs, flatten_metrics
SELECT well_name, well_uid, bha_name, hole_size, md_start, md_end, sections,
       COLUMNS('^(overall|surface|intermediate|curve|lateral)_.*')
FROM top_recent_runs
JOIN flatten_metrics USING (bha_id)
WHERE uid IN (SELECT well_uid FROM top_recent_runs)
