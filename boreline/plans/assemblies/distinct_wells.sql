-- uses: filter_hole_size
SELECT DISTINCT well_uid FROM filter_hole_size
