-- uses: flatten_metrics
WITH checked AS (
    SELECT uid, record_no, bha_id, unnest([
        CASE WHEN bha_id IS NULL THEN 'no_id' END,
        CASE WHEN md_start IS NULL OR md_end IS NULL OR md_end <= md_start THEN 'bad_depths'
             WHEN abs(overall_footage_drilled - (md_end - md_start)) > 2 THEN 'footage_mismatch' END,
        CASE WHEN overall_avg_rop IS NULL OR overall_avg_rop <= 0 THEN 'bad_rop' END,
        CASE WHEN overall_slide_percentage < 0 OR overall_slide_percentage > 100 THEN 'bad_slide' END,
        CASE WHEN coalesce(len(sections), 0) = 0 THEN 'no_sections' END
    ]) AS issue
    FROM flatten_metrics
)
SELECT * FROM checked WHERE issue IS NOT NULL
