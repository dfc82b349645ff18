-- uses: next_24h_footage
SELECT * EXCLUDE (phase_mode) FROM next_24h_footage WHERE phase_mode = 'cl'
