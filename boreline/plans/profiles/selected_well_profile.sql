-- uses: curve_lateral_profile, curve_lateral_windows
SELECT *
FROM curve_lateral_profile
WHERE well_info_id = (
    SELECT well_info_id
    FROM traces
    JOIN curve_lateral_windows USING (well_info_id)
    GROUP BY well_info_id
    ORDER BY count(*) DESC, well_info_id
    LIMIT 1
)
