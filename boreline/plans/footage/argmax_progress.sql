-- uses: depth_before
WITH gains AS (
    SELECT *, unnest([86400, 120]) AS lag_rows, unnest([depth_before_86400, depth_before_120]) AS start_depth
    FROM depth_before
)
SELECT well_info_id, phase_mode, lag_rows, sample_no,
       hole_depth - start_depth AS max_footage, start_depth, hole_depth AS end_depth
FROM gains
WHERE start_depth IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY well_info_id, phase_mode, lag_rows ORDER BY hole_depth - start_depth DESC, sample_no) = 1
