-- uses: section_samples
WITH steps AS (
    SELECT well_info_id, hole_section, CASE WHEN rsup = 1 AND rsub IN (1, 2) THEN rsub END AS kind,
           (epoch_us(lead(timepoint) OVER along) - epoch_us(timepoint)) / 3600e6 AS hours,
           greatest(lead(hole_depth) OVER along - hole_depth, 0) AS feet
    FROM section_samples
    WHERE hole_depth IS NOT NULL
    WINDOW along AS (PARTITION BY well_info_id, hole_section ORDER BY sample_no)
)
SELECT well_info_id, hole_section,
       sum(feet) FILTER (kind > 0) AS footage_drilled,
       footage_drilled / nullif(sum(hours) FILTER (kind > 0), 0) AS avg_rop,
       sum(feet) FILTER (kind = 1) / nullif(sum(hours) FILTER (kind = 1), 0) AS rotating_rop,
       sum(feet) FILTER (kind = 2) / nullif(sum(hours) FILTER (kind = 2), 0) AS sliding_rop,
       footage_drilled / nullif(sum(hours), 0) AS effective_rop,
       100 * coalesce(sum(feet) FILTER (kind = 2), 0) / nullif(footage_drilled, 0) AS slide_percentage
FROM steps
WHERE hours <= 0.25
GROUP BY well_info_id, hole_section
HAVING count(kind) > 0
