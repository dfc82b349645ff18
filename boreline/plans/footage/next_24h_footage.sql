-- uses: argmax_progress, mode_samples, label_well
SELECT best.* EXCLUDE (sample_no),
       later.hole_depth AS next_end_depth,
       later.hole_depth - end_depth AS next_footage,
       best.sample_no + lag_rows > sample_count AS next_truncated
FROM argmax_progress best
JOIN label_well USING (well_info_id, phase_mode)
JOIN mode_samples later USING (well_info_id, phase_mode)
WHERE later.sample_no = least(best.sample_no + lag_rows, sample_count)
