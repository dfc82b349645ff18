-- uses: bin_edges, depth_bucket
SELECT well_info_id, phase_mode, bin, count(hole_depth) AS sample_count
FROM bin_edges
LEFT JOIN depth_bucket USING (well_info_id, phase_mode, bin)
GROUP BY ALL
