-- uses: filter_on_bottom
SELECT well_info_id, date_trunc('hour', timepoint) AS hour_start, count(*) AS sample_count,
       avg(diff_press) AS mean_diff_press, max(diff_press) AS max_diff_press,
       first(timepoint ORDER BY diff_press DESC, timepoint) AS peak_ts
FROM filter_on_bottom
GROUP BY ALL
HAVING max(diff_press) > 2 * avg(diff_press)
