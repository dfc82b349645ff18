-- uses: section_samples
SELECT hole_section, 5 * floor(wt_on_bit / 5) + 0 AS weight_from, 10 * floor(rotary / 10) + 0 AS rotary_from,
       count(*) AS sample_count, count(DISTINCT well_info_id) AS well_count,
       avg(rop) AS mean_rop, median(rop) AS median_rop
FROM section_samples
WHERE on_bottom AND rop IS NOT NULL AND wt_on_bit IS NOT NULL AND rotary IS NOT NULL
GROUP BY ALL
