-- uses: cast_channels
SELECT well_info_id, timepoint AS gap_start, lead(timepoint) OVER along AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       depth AS depth_before, lead(depth) OVER along AS depth_after, depth_after - depth_before AS unseen_ft
FROM (SELECT well_info_id, timepoint, max(hole_depth) AS depth FROM cast_channels GROUP BY ALL)
WINDOW along AS (PARTITION BY well_info_id ORDER BY timepoint)
QUALIFY gap_seconds > 900
