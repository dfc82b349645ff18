-- uses: bha_section_metrics
SELECT hole_size, hole_section,
       count(*) AS record_count,
       count(DISTINCT well_uid) AS well_count,
       sum(footage_drilled) AS total_footage,
       sum(footage_drilled) / sum(footage_drilled / avg_rop) AS pooled_rop,
       quantile_cont(avg_rop, 0.5) AS median_rop,
       quantile_cont(avg_rop, 0.9) AS p90_rop,
       sum(m.slide_percentage * footage_drilled)
           / sum(footage_drilled) FILTER (m.slide_percentage IS NOT NULL) AS slide_percentage
FROM bha_section_metrics m
JOIN bha USING (bha_id)
WHERE isfinite(hole_size) AND hole_size > 0 AND footage_drilled > 0 AND avg_rop > 0
GROUP BY hole_size, hole_section
