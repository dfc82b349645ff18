-- uses: order_samples
WITH steps AS (
    SELECT *, count(*) FILTER (rsub = 1) OVER along AS rotated,
           epoch_us(lead(timepoint) OVER along) - epoch_us(timepoint) AS micros,
           coalesce(lead(hole_depth) OVER along, hole_depth) AS next_depth
    FROM order_samples
    WHERE rsup = 1 AND rsub IN (1, 2) AND hole_depth IS NOT NULL
    WINDOW along AS (PARTITION BY well_info_id ORDER BY sample_no)
)
SELECT well_info_id, row_number() OVER (PARTITION BY well_info_id ORDER BY rotated) AS slide_no,
       min(timepoint) AS start_ts,
       arg_min(hole_depth, sample_no) AS start_depth,
       arg_max(next_depth, sample_no) AS end_depth,
       coalesce(sum(micros) FILTER (micros <= 900e6), 0) / 3600e6 AS hours,
       end_depth - start_depth AS footage
FROM steps
WHERE rsub = 2
GROUP BY well_info_id, rotated
