-- uses: phase_windows, distinct_wells
WITH headers AS (
    SELECT * FROM well_header WHERE wellida IN (SELECT api FROM well_info)
), jobs AS (
    SELECT * FROM well_job WHERE jobtyp = 'DRILLING - ORIGINAL' AND idwell IN (SELECT idwell FROM headers)
)
SELECT 'well_info' AS table_name, count(*) AS row_count FROM well_info
UNION ALL
SELECT 'well_header', count(*) FROM headers
UNION ALL
SELECT 'well_job', count(*) FROM jobs
UNION ALL
SELECT 'job_phase', count(*)
FROM job_phase
WHERE code1 IN ('INTERMEDIATE', 'CURVE', 'LATERAL') AND code2 = 'DRILL' AND code3 = 'DRILL'
  AND idrecparent IN (SELECT idrec FROM jobs)
UNION ALL
SELECT 'traces', count(*)
FROM traces s
SEMI JOIN phase_windows w ON s.well_info_id = w.well_info_id AND start_ts < timepoint AND timepoint < end_ts
UNION ALL
SELECT 'bha', count(*) FROM bha WHERE hole_size > 6.75 AND hole_size < 12.25
UNION ALL
SELECT 'wellbore', count(*) FROM wellbore WHERE well_uid IN (SELECT well_uid FROM distinct_wells)
UNION ALL
SELECT 'bha_docs', count(*) FROM bha_docs WHERE uid IN (SELECT well_uid FROM distinct_wells)
