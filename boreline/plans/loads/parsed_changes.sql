SELECT *, coalesce(json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.bha'), 'NULL') IN ('ARRAY', 'NULL'), false)
          AS is_valid
FROM (SELECT DISTINCT *, CASE WHEN json_valid(doc_json) THEN doc_json END AS doc FROM bha_doc_changes)
