-- uses: bin_edges, smoothed_samples
SELECT e.well_info_id, e.phase_mode, timepoint, hole_depth, bin
FROM bin_edges e
JOIN smoothed_samples s
    ON s.well_info_id = e.well_info_id AND s.phase_mode = e.phase_mode
   AND top_md < hole_depth AND hole_depth <= bottom_md
