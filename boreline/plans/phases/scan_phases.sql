SELECT wellname, wellida, idwell, jobtyp, idrec, code1, code2, code3, dttmstartactual, dttmendactual
FROM well_header
JOIN well_job USING (idwell)
JOIN job_phase ON idrec = idrecparent
