WITH sampled AS (
    SELECT well_info_id, 1 + (epoch_us(timepoint) - epoch_us(spud)) // 86400000000 AS day_no,
           count(*) AS samples, min(hole_depth) AS low, max(hole_depth) AS high
    FROM traces
    JOIN well_info USING (well_info_id)
    WHERE isfinite(hole_depth) AND timepoint >= spud
    GROUP BY ALL
), calendar AS (
    SELECT well_info_id, unnest(generate_series(min(day_no), max(day_no))) AS day_no FROM sampled GROUP BY well_info_id
), reached AS (
    SELECT *, max(high) OVER (PARTITION BY well_info_id ORDER BY day_no) AS depth_reached
    FROM calendar
    LEFT JOIN sampled USING (well_info_id, day_no)
)
SELECT well_info_id, day_no::INTEGER AS day_no, coalesce(samples, 0) AS sample_count, depth_reached,
       depth_reached - coalesce(lag(depth_reached) OVER (PARTITION BY well_info_id ORDER BY day_no), low) AS footage
FROM reached
