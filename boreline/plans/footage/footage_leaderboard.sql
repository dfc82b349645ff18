-- uses: best_24h_footage_by_clock, phase_windows
WITH ranked AS (
    SELECT phase_mode, date_trunc('month', to_ts)::DATE AS month_start,
           row_number() OVER (
               PARTITION BY phase_mode, date_trunc('month', to_ts)
               ORDER BY max_footage DESC, to_ts, well_info_id)::INTEGER AS place,
           well_info_id, well_name, max_footage, to_ts
    FROM best_24h_footage_by_clock
    JOIN phase_windows USING (well_info_id, phase_mode)
)
SELECT *, NOT EXISTS (
              SELECT 1
              FROM ranked other
              WHERE other.phase_mode = r.phase_mode AND other.to_ts < r.to_ts AND other.max_footage >= r.max_footage
          ) AS is_record
FROM ranked r
WHERE place <= 10
