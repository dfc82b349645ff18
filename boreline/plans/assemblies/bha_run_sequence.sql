-- uses: run_records
SELECT uid, row_number() OVER earlier::INTEGER AS run_no, bha_id, md_start, md_end,
       count(*) OVER (PARTITION BY uid) AS run_count,
       md_start - max(md_end) OVER earlier AS gap_ft
FROM (SELECT DISTINCT uid, bha_id, md_start, md_end FROM run_records)
WHERE uid IS NOT NULL AND bha_id IS NOT NULL AND md_start < md_end
WINDOW earlier AS (PARTITION BY uid ORDER BY md_start, md_end, bha_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
