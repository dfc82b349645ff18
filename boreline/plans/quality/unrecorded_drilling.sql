-- uses: section_windows
WITH spans AS (
    SELECT well_info_id, min(start_ts) AS opening, max(end_ts) AS closing
    FROM section_windows
    WHERE start_ts < end_ts
    GROUP BY well_info_id
), outside AS (
    SELECT s.*
    FROM traces s
    ANTI JOIN section_windows w ON s.well_info_id = w.well_info_id AND start_ts < timepoint AND timepoint < end_ts
    WHERE rsup = 1 AND isfinite(hole_depth)
)
SELECT well_info_id, timepoint::DATE AS sample_date,
       CASE WHEN opening IS NULL THEN 'no_window'
            WHEN timepoint <= opening THEN 'before_first'
            WHEN timepoint >= closing THEN 'after_last'
            ELSE 'between' END AS reason,
       count(*) AS sample_count,
       min(timepoint) AS first_ts, max(timepoint) AS last_ts,
       min(hole_depth) AS min_depth, max(hole_depth) AS max_depth
FROM outside
LEFT JOIN spans USING (well_info_id)
GROUP BY ALL
