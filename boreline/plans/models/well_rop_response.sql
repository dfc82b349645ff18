-- uses: section_samples
WITH logs AS (
    SELECT well_info_id, hole_section, ln(rop) AS y, ln(wt_on_bit) AS w, ln(rotary) AS r
    FROM section_samples
    WHERE on_bottom AND rop > 0 AND wt_on_bit > 0 AND rotary > 0
), fits AS (
    SELECT well_info_id, hole_section, count(*) AS sample_count,
           CASE WHEN min(y) < max(y) AND min(w) < max(w) AND min(r) < max(r) AND corr(w, r) ** 2 <= 0.9999
                THEN 1 - corr(w, r) ** 2 END AS independence,
           (corr(y, w) - corr(y, r) * corr(w, r)) / independence AS weight_beta,
           (corr(y, r) - corr(y, w) * corr(w, r)) / independence AS rotary_beta,
           weight_beta * stddev_pop(y) / stddev_pop(w) AS weight_exponent,
           rotary_beta * stddev_pop(y) / stddev_pop(r) AS rotary_exponent,
           avg(y) - weight_exponent * avg(w) - rotary_exponent * avg(r) AS intercept,
           weight_beta * corr(y, w) + rotary_beta * corr(y, r) AS r_squared
    FROM logs
    GROUP BY well_info_id, hole_section
)
SELECT well_info_id, hole_section, sample_count, intercept, weight_exponent, rotary_exponent, r_squared
FROM fits
WHERE sample_count >= 30
