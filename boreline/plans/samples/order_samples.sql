-- uses: cast_channels
SELECT well_info_id,
       row_number() OVER (
           PARTITION BY well_info_id
           ORDER BY timepoint, hole_depth NULLS FIRST, rop NULLS FIRST, diff_press NULLS FIRST,
                    pressure NULLS FIRST, pump_rate NULLS FIRST, ctor NULLS FIRST, wt_on_bit NULLS FIRST,
                    rotary NULLS FIRST, rsup NULLS FIRST, rsub NULLS FIRST, loaded_at) AS sample_no,
       * EXCLUDE (well_info_id)
FROM cast_channels
