WITH RECURSIVE records (origin, record_id, api, well_name) AS (
    SELECT 'catalog', well_info_id::VARCHAR, api, well_name FROM well_info
    UNION ALL
    SELECT 'operations', idwell, wellida, wellname FROM well_header
    UNION ALL
    SELECT 'equipment', well_uid, NULL, well_name FROM wellbore WHERE well_uid IS NOT NULL
), keyed AS (
    SELECT origin || ':' || record_id AS node,
           nullif(regexp_extract(regexp_replace(api, '[^0-9]', '', 'g'), '^.{10}'), '') AS api_key,
           upper(regexp_replace(well_name, '[^A-Za-z0-9]', '', 'g')) AS name_key
    FROM records
), links AS (
    SELECT a.node, b.node AS other FROM keyed a JOIN keyed b USING (api_key)
    UNION
    SELECT a.node, b.node FROM keyed a JOIN keyed b USING (name_key) WHERE regexp_matches(name_key, '[0-9]')
), reached (node, other) AS (
    SELECT node, node FROM keyed
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON reached.other = links.node
)
SELECT origin, record_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM records
JOIN reached ON node = origin || ':' || record_id
GROUP BY ALL
