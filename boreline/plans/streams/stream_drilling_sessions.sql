-- uses: order_samples
WITH drilling AS (
    SELECT *, timepoint > lag(timepoint) OVER along + INTERVAL 900 SECOND AS after_break
    FROM order_samples
    WHERE rsup = 1
    WINDOW along AS (PARTITION BY well_info_id ORDER BY sample_no)
), spells AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY well_info_id ORDER BY sample_no) AS spell FROM drilling
)
SELECT well_info_id, min(timepoint) AS start_ts, max(timepoint) AS end_ts, count(*) AS sample_count,
       max(hole_depth) - min(hole_depth) AS footage, avg(rop) AS mean_rop
FROM spells
GROUP BY well_info_id, spell
