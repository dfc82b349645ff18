-- uses: cast_channels
SELECT * FROM cast_channels WHERE well_info_id IN (SELECT well_info_id FROM well_info)
