-- uses: mode_samples
SELECT well_info_id, phase_mode, count(*) AS sample_count, well_name FROM mode_samples GROUP BY ALL
