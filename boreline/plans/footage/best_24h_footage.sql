-- uses: argmax_progress
SELECT * EXCLUDE (sample_no) FROM argmax_progress
