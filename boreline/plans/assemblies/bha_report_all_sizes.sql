-- uses: join_wellbore_bha, flatten_metrics
SELECT bha_id, updated_at, well_name, well_uid, bha_name,
       CASE WHEN isfinite(hole_size) THEN hole_size END AS hole_size, md_start, md_end, sections,
       COLUMNS('^(overall|surface|intermediate|curve|lateral)_.*')
FROM join_wellbore_bha
JOIN flatten_metrics USING (bha_id)
WHERE uid IN (SELECT well_uid FROM join_wellbore_bha)
