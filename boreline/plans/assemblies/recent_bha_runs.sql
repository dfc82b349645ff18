-- uses: top_recent_runs, run_records
WITH found AS (
    SELECT bha_id, count(*) AS records FROM run_records WHERE uid IN (SELECT well_uid FROM top_recent_runs) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, bha_id, well_name NULLS LAST)::INTEGER AS place,
       top_recent_runs.*, coalesce(records, 0) AS record_count
FROM top_recent_runs
LEFT JOIN found USING (bha_id)
