-- uses: deciding_changes, bha_json_load, flatten_metrics
SELECT uid, change_id, 1::BIGINT AS document_count,
       count(*) FILTER (outcome = 'ok') AS run_count, sum(footage_drilled) AS total_footage
FROM deciding_changes
JOIN bha_json_load USING (uid, change_id)
GROUP BY uid, change_id
UNION ALL
SELECT uid, NULL, document_count, count(record_no), sum(overall_footage_drilled)
FROM (SELECT uid, count(*) AS document_count FROM bha_docs WHERE uid IS NOT NULL GROUP BY uid)
LEFT JOIN flatten_metrics USING (uid)
WHERE uid NOT IN (SELECT uid FROM deciding_changes)
GROUP BY uid, document_count
