-- uses: section_samples
WITH readings AS (
    SELECT hole_section, well_info_id, sample_no,
           unnest(['rop', 'diff_press', 'pressure', 'pump_rate', 'ctor', 'wt_on_bit', 'rotary']) AS channel,
           unnest([rop, diff_press, pressure, pump_rate, ctor, wt_on_bit, rotary]) AS reading
    FROM section_samples
    WHERE on_bottom AND is_clean
)
SELECT hole_section, a.channel AS channel_a, b.channel AS channel_b, count(*) AS sample_count,
       CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
            THEN corr(a.reading, b.reading) END AS correlation
FROM readings a
JOIN readings b USING (hole_section, well_info_id, sample_no)
WHERE a.channel < b.channel
GROUP BY ALL
