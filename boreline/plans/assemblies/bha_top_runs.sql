-- uses: bha_section_metrics
WITH runs AS (
    SELECT hole_size, hole_section, bha_id, well_uid, max(effective_rop) AS effective_rop
    FROM bha_section_metrics
    JOIN bha USING (bha_id)
    WHERE isfinite(hole_size) AND hole_size > 0 AND effective_rop > 0
    GROUP BY ALL
), latest AS (
    SELECT well_uid, first(well_name ORDER BY updated_at DESC NULLS LAST, well_name NULLS LAST) AS well_name
    FROM wellbore
    GROUP BY well_uid
)
SELECT hole_size, hole_section,
       row_number() OVER (PARTITION BY hole_size, hole_section ORDER BY effective_rop DESC, bha_id)::INTEGER AS place,
       bha_id, effective_rop, well_uid, well_name
FROM runs
LEFT JOIN latest USING (well_uid)
QUALIFY place <= 10
