SELECT wellname AS well_name, wellida AS api, idwell, jobtyp, idrec, code1 AS hole_section, code2, code3,
       dttmstartactual AS start_ts, dttmendactual AS end_ts
FROM well_header
JOIN well_job USING (idwell)
JOIN job_phase ON idrec = idrecparent
