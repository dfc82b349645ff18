-- uses: next_24h_footage
SELECT well_info_id, phase_mode, lag_rows, end_depth, next_end_depth, next_footage FROM next_24h_footage
