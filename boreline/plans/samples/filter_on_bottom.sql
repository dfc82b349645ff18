-- uses: cast_channels
SELECT * FROM cast_channels WHERE rsup = 1 AND rsub = 1 AND diff_press > 100
