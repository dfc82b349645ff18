-- uses: project_columns
SELECT * REPLACE (
           nullif(well_name, '') AS well_name, nullif(well_uid, '') AS well_uid, nullif(bha_name, '') AS bha_name)
FROM project_columns
