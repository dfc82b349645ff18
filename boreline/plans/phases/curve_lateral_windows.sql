-- uses: phase_windows
SELECT * EXCLUDE (phase_mode) FROM phase_windows WHERE phase_mode = 'cl'
