-- uses: section_samples
SELECT well_info_id, hole_section, timepoint::DATE AS sample_date, count(*) AS sample_count,
       min(hole_depth) AS min_depth, max(hole_depth) AS max_depth,
       count(*) FILTER (on_bottom) AS on_bottom_count, avg(rop) FILTER (on_bottom) AS mean_rop
FROM section_samples
WHERE hole_depth IS NOT NULL
GROUP BY ALL
