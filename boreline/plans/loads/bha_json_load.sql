-- uses: parsed_changes
WITH elements AS (
    SELECT change_id, generate_subscripts(runs, 1) AS record_no, unnest(runs) AS run
    FROM (SELECT change_id, json_extract(doc, '$.bha[*]') AS runs FROM parsed_changes WHERE is_valid)
), records AS (
    SELECT *, list_transform(
               json_extract(run, ['$.mdStart', '$.mdEnd', '$.footageDrilled.section.all', '$.avgRop.section.all',
                                  '$.rotatingROP.section.all', '$.slidingROP.section.all',
                                  '$.effectiveROP.section.all', '$.slidePercentage.section.all']),
               lambda v: CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(v AS DOUBLE))
                              THEN try_cast(v AS DOUBLE) END) AS numbers
    FROM elements
    WHERE json_type(run) = 'OBJECT'
)
SELECT change_id, coalesce(record_no, 0)::INTEGER AS record_no, uid,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN run IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
       CASE WHEN json_type(run, '$._id') = 'VARCHAR' THEN run ->> '$._id' END AS bha_id,
       CASE WHEN json_type(run, '$.name') = 'VARCHAR' THEN run ->> '$.name' END AS bha_name,
       numbers[1] AS md_start,
       numbers[2] AS md_end,
       numbers[3] AS footage_drilled,
       numbers[4] AS avg_rop,
       numbers[5] AS rotating_rop,
       numbers[6] AS sliding_rop,
       numbers[7] AS effective_rop,
       numbers[8] AS slide_percentage
FROM parsed_changes
LEFT JOIN records USING (change_id)
WHERE change_type = 'upsert'
