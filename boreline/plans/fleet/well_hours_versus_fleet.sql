-- uses: depth_profile, phase_windows
SELECT well_info_id, phase_mode, well_name, count(*) AS bin_count,
       sum(90 / rop) AS well_hours, sum(90 / pace) AS fleet_hours, sum(90 / rop) / sum(90 / pace) AS hours_ratio
FROM (SELECT *, median(rop) OVER (PARTITION BY phase_mode, depth) AS pace FROM depth_profile WHERE rop > 0)
JOIN phase_windows USING (well_info_id, phase_mode)
GROUP BY ALL
