-- uses: order_samples
WITH timed AS (
    SELECT *, epoch_us(lead(timepoint) OVER along) - epoch_us(timepoint) AS micros
    FROM order_samples
    WINDOW along AS (PARTITION BY well_info_id ORDER BY sample_no)
)
SELECT well_info_id, timepoint::DATE AS sample_date,
       CASE WHEN rsup = 1 AND rsub = 1 THEN 'rotating'
            WHEN rsup = 1 AND rsub = 2 THEN 'sliding'
            WHEN rsup = 2 THEN 'connection'
            WHEN rsup = 3 THEN 'circulating'
            WHEN rsup = 4 THEN 'tripping'
            ELSE 'other' END AS activity,
       count(*) AS sample_count,
       coalesce(sum(micros) FILTER (micros <= 900e6), 0) / 3600e6 AS total_hours
FROM timed
GROUP BY ALL
