SELECT uid, record_no::INTEGER AS record_no, run._id AS bha_id, run.name AS bha_name,
       CASE WHEN isfinite(run.mdStart) THEN run.mdStart END AS md_start,
       CASE WHEN isfinite(run.mdEnd) THEN run.mdEnd END AS md_end,
       run
FROM (SELECT uid, generate_subscripts(bha, 1) AS record_no, unnest(bha) AS run FROM bha_docs)
WHERE run IS NOT NULL
