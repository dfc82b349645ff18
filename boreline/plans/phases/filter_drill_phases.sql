-- uses: join_job_phases
SELECT *
FROM join_job_phases
WHERE jobtyp = 'DRILLING - ORIGINAL' AND code2 = 'DRILL' AND code3 = 'DRILL'
  AND hole_section IN ('SURFACE', 'INTERMEDIATE', 'CURVE', 'LATERAL')
