-- uses: cast_channels
SELECT well_info_id, timepoint::DATE AS sample_date,
       count(*) AS reading_count, count(DISTINCT timepoint) AS timepoint_count, avg(hole_depth) AS mean_depth
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM cast_channels)
GROUP BY ALL
