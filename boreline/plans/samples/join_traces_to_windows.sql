-- uses: cast_channels, phase_windows
SELECT s.*, phase_mode
FROM cast_channels s
JOIN phase_windows USING (well_info_id)
WHERE start_ts < timepoint AND timepoint < end_ts
