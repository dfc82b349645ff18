-- uses: deciding_changes, bha_json_load
SELECT uid, record_no, change_id, bha_id, bha_name, hole_size, md_start, md_end,
       footage_drilled, avg_rop, rotating_rop, sliding_rop, effective_rop, slide_percentage
FROM deciding_changes
JOIN bha_json_load USING (uid, change_id)
JOIN bha USING (bha_id)
WHERE hole_size > 6.75 AND hole_size < 12.25
