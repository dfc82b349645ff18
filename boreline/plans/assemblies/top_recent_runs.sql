-- uses: filter_hole_size
SELECT * FROM filter_hole_size ORDER BY updated_at DESC NULLS LAST, bha_id, well_name NULLS LAST LIMIT 1000
