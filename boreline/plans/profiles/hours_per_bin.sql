-- uses: bin_mean
SELECT *, 90 / nullif(rop, 0) AS hours, coalesce(rop = 0, false) AS is_infinite FROM bin_mean
