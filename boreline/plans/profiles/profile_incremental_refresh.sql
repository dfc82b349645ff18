-- uses: curve_lateral_profile
SELECT *, well_info_id IN (SELECT well_info_id FROM traces WHERE loaded_at >= TIMESTAMP '2024-02-15') AS refreshed
FROM curve_lateral_profile
