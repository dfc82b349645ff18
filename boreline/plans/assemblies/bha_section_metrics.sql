-- uses: flatten_metrics
SELECT *
FROM (
    SELECT uid, record_no, bha_id, 'all', COLUMNS('^overall_.*') FROM flatten_metrics
    UNION ALL
    SELECT uid, record_no, bha_id, 'surface', COLUMNS('^surface_.*') FROM flatten_metrics
    UNION ALL
    SELECT uid, record_no, bha_id, 'intermediate', COLUMNS('^intermediate_.*') FROM flatten_metrics
    UNION ALL
    SELECT uid, record_no, bha_id, 'curve', COLUMNS('^curve_.*') FROM flatten_metrics
    UNION ALL
    SELECT uid, record_no, bha_id, 'lateral', COLUMNS('^lateral_.*') FROM flatten_metrics
) AS sections (uid, record_no, bha_id, hole_section,
               footage_drilled, avg_rop, rotating_rop, sliding_rop, effective_rop, slide_percentage)
WHERE coalesce(footage_drilled, avg_rop, rotating_rop, sliding_rop, effective_rop, slide_percentage) IS NOT NULL
