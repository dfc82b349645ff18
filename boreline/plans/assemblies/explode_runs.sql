-- uses: run_records
SELECT * EXCLUDE (run) FROM run_records
