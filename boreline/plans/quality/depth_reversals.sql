-- uses: order_samples
WITH peaks AS (
    SELECT *, max(hole_depth) OVER (PARTITION BY well_info_id ORDER BY sample_no) AS peak
    FROM order_samples
    WHERE hole_depth IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (peak - hole_depth <= 2) OVER (PARTITION BY well_info_id ORDER BY sample_no) AS run
    FROM peaks
)
SELECT well_info_id, row_number() OVER (PARTITION BY well_info_id ORDER BY run) AS episode_no,
       min(timepoint) AS start_ts, max(timepoint) AS end_ts, count(*) AS sample_count,
       min(peak) AS peak_depth, max(peak - hole_depth) AS max_setback
FROM runs
WHERE peak - hole_depth > 2
GROUP BY well_info_id, run
