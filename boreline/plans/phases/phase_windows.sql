-- uses: phase_bounds
SELECT * REPLACE (coalesce(end_ts, TIMESTAMP '2024-03-01') AS end_ts) FROM phase_bounds
