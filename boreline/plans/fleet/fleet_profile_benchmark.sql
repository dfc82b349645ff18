-- uses: depth_profile
SELECT phase_mode, depth, channel, count(*) AS well_count, avg(reading) AS mean_value,
       quantile_cont(reading, 0.1) AS p10, quantile_cont(reading, 0.5) AS p50, quantile_cont(reading, 0.9) AS p90
FROM (
    SELECT *, unnest(['rop', 'wt_on_bit', 'rotary']) AS channel, unnest([rop, wt_on_bit, rotary]) AS reading
    FROM depth_profile
)
WHERE reading IS NOT NULL
GROUP BY ALL
