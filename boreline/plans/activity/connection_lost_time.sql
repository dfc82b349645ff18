-- uses: connection_times
WITH targeted AS (
    SELECT *, date_trunc('month', start_ts)::DATE AS month_start,
           quantile_cont(pause_seconds, 0.25) OVER (PARTITION BY date_trunc('month', start_ts)) AS target_seconds
    FROM connection_times
)
SELECT well_info_id, month_start, target_seconds,
       count(*) AS connection_count,
       avg(pause_seconds) AS mean_seconds,
       sum(greatest(pause_seconds - target_seconds, 0)) / 3600 AS lost_hours
FROM targeted
GROUP BY ALL
