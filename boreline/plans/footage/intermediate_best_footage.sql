-- uses: best_24h_footage
SELECT * EXCLUDE (phase_mode) FROM best_24h_footage WHERE phase_mode = 'int'
