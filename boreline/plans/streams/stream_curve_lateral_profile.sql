-- uses: curve_lateral_profile
SELECT * FROM curve_lateral_profile
