-- uses: cast_channels
SELECT * FROM cast_channels WHERE hole_depth IS NOT NULL
