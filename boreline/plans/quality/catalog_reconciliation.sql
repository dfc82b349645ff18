WITH numbers AS (
    SELECT api,
           nullif(regexp_extract(regexp_replace(api, '[^0-9]', '', 'g'), '^.{10}'), '') AS api_key,
           (SELECT count(*) FROM well_info w WHERE w.api = n.api) AS catalog_wells,
           (SELECT count(*) FROM well_header WHERE wellida = n.api) AS header_wells,
           (SELECT count(*) FROM traces JOIN well_info w USING (well_info_id) WHERE w.api = n.api) AS sample_count
    FROM (SELECT api FROM well_info UNION SELECT wellida FROM well_header) n
    WHERE api IS NOT NULL
)
SELECT api, catalog_wells, header_wells, sample_count,
       CASE WHEN catalog_wells = 1 AND header_wells = 1 THEN 'matched'
            WHEN catalog_wells > 0 AND header_wells > 0 THEN 'ambiguous'
            WHEN header_wells = 0 AND api_key IN (SELECT api_key FROM numbers WHERE header_wells > 0)
              OR catalog_wells = 0 AND api_key IN (SELECT api_key FROM numbers WHERE catalog_wells > 0)
                THEN 'format_mismatch'
            WHEN header_wells = 0 THEN 'catalog_only'
            ELSE 'header_only' END AS outcome
FROM numbers
