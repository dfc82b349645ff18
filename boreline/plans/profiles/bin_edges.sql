-- uses: depth_bounds
SELECT well_info_id, phase_mode, bin, depth_in + 90 * (bin - 1) AS top_md, depth_in + 90 * bin AS bottom_md
FROM (SELECT *, unnest(generate_series(1, (depth_out - depth_in) // 90)) AS bin FROM depth_bounds)
