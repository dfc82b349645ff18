WITH readings AS (
    SELECT well_info_id,
           unnest(['hole_depth', 'rop', 'diff_press', 'pressure', 'pump_rate', 'ctor', 'wt_on_bit', 'rotary'])
               AS channel,
           unnest([hole_depth, rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary]) AS reading
    FROM traces
), judged AS (
    SELECT *, CASE WHEN isfinite(reading) AND reading <> -999.25 THEN reading END AS good FROM readings
)
SELECT well_info_id, channel,
       count(*) FILTER (reading IS NULL) AS null_count,
       count(*) FILTER (isnan(reading)) AS nan_count,
       count(*) FILTER (isinf(reading)) AS infinite_count,
       count(*) FILTER (reading = -999.25) AS no_reading_count,
       count(good) AS valid_count, min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value
FROM judged
GROUP BY ALL
