-- uses: mode_samples
WITH smoothed AS (
    SELECT well_info_id, well_name, sample_no, hole_depth, rsub,
           CASE WHEN count(wt_on_bit) OVER recent = 90 THEN avg(wt_on_bit) OVER recent END AS wt_on_bit,
           CASE WHEN count(rotary) OVER recent = 90 THEN avg(rotary) OVER recent END AS rotary,
           CASE WHEN count(rop) OVER recent = 90 THEN avg(rop) OVER recent END AS rop
    FROM mode_samples
    WHERE phase_mode = 'int' AND rsup = 1 AND rsub IN (1, 2)
    WINDOW recent AS (PARTITION BY well_info_id ORDER BY sample_no ROWS 89 PRECEDING)
), bounds AS (
    SELECT well_info_id, well_name,
           trunc(arg_min(hole_depth, sample_no))::BIGINT AS depth_in,
           trunc(arg_max(hole_depth, sample_no))::BIGINT AS depth_out
    FROM smoothed
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(90, depth_out - depth_in, 90))::DOUBLE AS depth FROM bounds
)
SELECT b.well_info_id, depth, avg(wt_on_bit) AS wt_on_bit, avg(rotary) AS rotary, avg(rop) AS rop, b.well_name,
       depth_in + depth AS bottom_md,
       count(hole_depth) AS sample_count,
       count(*) FILTER (rsub = 2) AS sliding_count
FROM bins b
LEFT JOIN smoothed s
    ON s.well_info_id = b.well_info_id AND depth_in + depth - 90 < hole_depth AND hole_depth <= depth_in + depth
GROUP BY ALL
