-- uses: join_wellbore_bha
SELECT * FROM join_wellbore_bha WHERE hole_size > 6.75 AND hole_size < 12.25
