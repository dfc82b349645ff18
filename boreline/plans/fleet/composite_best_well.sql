-- uses: curve_lateral_profile
WITH fastest AS (
    SELECT depth, count(*) OVER (PARTITION BY depth) AS well_count,
           well_info_id, rop, wt_on_bit, rotary, diff_press, pump_rate
    FROM curve_lateral_profile
    WHERE rop > 0
    QUALIFY row_number() OVER (PARTITION BY depth ORDER BY round(ln(rop), 11) DESC, well_info_id) = 1
)
SELECT *, sum(90 / rop) OVER (ORDER BY depth) AS best_cum_hours FROM fastest
