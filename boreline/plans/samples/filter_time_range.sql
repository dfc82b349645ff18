-- uses: cast_channels
SELECT s.*
FROM cast_channels s
JOIN well_info USING (well_info_id)
WHERE spud < timepoint AND timepoint < rig_release
