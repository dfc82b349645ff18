-- uses: run_records, cast_channels
WITH equipment_names AS (
    SELECT upper(regexp_replace(well_name, '[^A-Za-z0-9]', '', 'g')) AS name_key, min(well_uid) AS well_uid
    FROM wellbore
    GROUP BY name_key
    HAVING count(DISTINCT well_uid) = 1
), catalog_names AS (
    SELECT upper(regexp_replace(well_name, '[^A-Za-z0-9]', '', 'g')) AS name_key, min(well_info_id) AS well_info_id
    FROM well_info
    GROUP BY name_key
    HAVING count(*) = 1
)
SELECT well_uid, bha_id, md_start, md_end, s.*
FROM (SELECT DISTINCT uid AS well_uid, bha_id, md_start, md_end FROM run_records WHERE bha_id IS NOT NULL)
JOIN equipment_names USING (well_uid)
JOIN catalog_names USING (name_key)
JOIN cast_channels s USING (well_info_id)
WHERE name_key <> '' AND rsup = 1 AND rsub = 1 AND md_start < hole_depth AND hole_depth <= md_end
