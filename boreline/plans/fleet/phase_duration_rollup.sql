-- uses: section_windows
WITH finished AS (
    SELECT well_info_id, year(start_ts)::VARCHAR AS started, hole_section AS section,
           (epoch_us(end_ts) - epoch_us(start_ts)) / 3600e6 AS hours
    FROM section_windows
    WHERE NOT is_open AND end_ts > start_ts
)
SELECT coalesce(started, 'ALL') AS start_year, coalesce(section, 'ALL') AS hole_section,
       count(*) AS window_count, count(DISTINCT well_info_id) AS well_count,
       avg(hours) AS mean_hours, median(hours) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM finished
GROUP BY CUBE (started, section)
HAVING count(*) > 0
