-- uses: order_samples
WITH states AS (
    SELECT *, count(*) FILTER (rsup = 1) OVER (PARTITION BY well_info_id ORDER BY sample_no) AS drilled
    FROM order_samples
    WHERE rsup IS NOT NULL
), pauses AS (
    SELECT well_info_id, drilled, min(timepoint) AS start_ts, first(hole_depth ORDER BY sample_no) AS hole_depth
    FROM states
    WHERE rsup <> 1 AND drilled > 0
    GROUP BY well_info_id, drilled
    HAVING bool_or(rsup = 2) AND NOT bool_or(rsup = 4)
)
SELECT p.well_info_id, row_number() OVER (PARTITION BY p.well_info_id ORDER BY p.drilled) AS connection_no,
       start_ts, resumed.timepoint AS end_ts,
       (epoch_us(resumed.timepoint) - epoch_us(start_ts)) / 1e6 AS pause_seconds,
       p.hole_depth
FROM pauses p
JOIN states resumed ON resumed.well_info_id = p.well_info_id AND resumed.drilled = p.drilled + 1 AND resumed.rsup = 1
