-- uses: order_samples
SELECT * EXCLUDE (sample_no)
FROM order_samples
QUALIFY row_number() OVER (PARTITION BY well_info_id, timepoint ORDER BY loaded_at DESC, sample_no DESC) = 1
