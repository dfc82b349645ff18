-- uses: distinct_wells
SELECT uid, bha FROM bha_docs WHERE uid IN (SELECT well_uid FROM distinct_wells)
