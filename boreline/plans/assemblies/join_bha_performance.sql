-- uses: filter_hole_size, flatten_metrics
SELECT bha_id, updated_at, well_name, well_uid, bha_name, hole_size, md_start, md_end, sections,
       COLUMNS('^(overall|surface|intermediate|curve|lateral)_.*')
FROM filter_hole_size
JOIN flatten_metrics USING (bha_id)
WHERE uid IN (SELECT well_uid FROM filter_hole_size)
