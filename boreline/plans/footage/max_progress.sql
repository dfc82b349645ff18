-- uses: argmax_progress
SELECT well_info_id, phase_mode, lag_rows, max_footage FROM argmax_progress
