-- uses: run_records
SELECT coalesce(b.bha_id, r.bha_id) AS bha_id, well_uid,
       count(r.bha_id) AS record_count,
       count(r.bha_id) FILTER (uid IS NULL OR well_uid IS NULL OR uid <> well_uid) AS foreign_count,
       CASE WHEN b.bha_id IS NULL THEN 'no_run'
            WHEN record_count = 0 THEN 'no_record'
            WHEN foreign_count > 0 THEN 'misfiled'
            WHEN record_count > 1 THEN 'repeated'
            ELSE 'ok' END AS outcome
FROM bha b
FULL JOIN (SELECT * FROM run_records WHERE bha_id IS NOT NULL) r ON b.bha_id = r.bha_id
GROUP BY b.bha_id, r.bha_id, well_uid
