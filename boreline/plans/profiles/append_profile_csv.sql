-- uses: intermediate_profile
SELECT depth, wt_on_bit, rotary, rop, nullif(well_name, '') AS well_name FROM intermediate_profile
