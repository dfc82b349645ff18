SELECT well_info_id, date_trunc('hour', timepoint) + to_hours(ahead) AS period_end, count(*) AS sample_count,
       min(hole_depth) AS min_depth, max(hole_depth) AS max_depth, max(hole_depth) - min(hole_depth) AS footage
FROM (SELECT *, unnest(generate_series(1, 24)) AS ahead FROM traces WHERE isfinite(hole_depth))
GROUP BY ALL
