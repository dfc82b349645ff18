-- uses: order_samples
WITH readings AS (
    SELECT well_info_id, sample_no, timepoint,
           unnest(['rop', 'diff_press', 'pressure', 'ctor', 'wt_on_bit']) AS channel,
           unnest([rop, diff_press, pressure, ctor, wt_on_bit]) AS reading
    FROM order_samples
    WHERE rsup = 1 AND rsub = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY well_info_id, channel ORDER BY sample_no)
              - row_number() OVER (PARTITION BY well_info_id, channel, reading ORDER BY sample_no) AS run
    FROM readings
)
SELECT well_info_id, channel, min(timepoint) AS start_ts, max(timepoint) AS end_ts,
       reading AS stuck_value, count(*) AS sample_count
FROM runs
WHERE reading IS NOT NULL
GROUP BY well_info_id, channel, reading, run
HAVING sample_count >= 10 AND end_ts >= start_ts + INTERVAL 1800 SECOND
