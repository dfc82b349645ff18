-- uses: mode_samples
WITH points AS (
    SELECT well_info_id, phase_mode, timepoint, max(hole_depth) AS depth FROM mode_samples GROUP BY ALL
), gains AS (
    SELECT p.well_info_id, p.phase_mode, p.depth - earlier.depth AS max_footage,
           earlier.timepoint AS from_ts, p.timepoint AS to_ts, earlier.depth AS start_depth, p.depth AS end_depth,
           later.depth - p.depth AS next_footage
    FROM points p
    ASOF JOIN points earlier
        ON p.well_info_id = earlier.well_info_id AND p.phase_mode = earlier.phase_mode
       AND p.timepoint - INTERVAL 24 HOUR <= earlier.timepoint
    ASOF JOIN points later
        ON p.well_info_id = later.well_info_id AND p.phase_mode = later.phase_mode
       AND p.timepoint + INTERVAL 24 HOUR >= later.timepoint
)
SELECT *
FROM gains
QUALIFY row_number() OVER (PARTITION BY well_info_id, phase_mode ORDER BY max_footage DESC, to_ts) = 1
