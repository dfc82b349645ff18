-- uses: join_bha_performance
SELECT * EXCLUDE (bha_id, updated_at) FROM join_bha_performance
