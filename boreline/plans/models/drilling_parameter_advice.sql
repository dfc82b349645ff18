-- uses: section_samples
WITH wells AS (
    SELECT well_info_id, hole_section, 500 * floor(hole_depth / 500) AS depth_from,
           median(rop) AS rop, median(wt_on_bit) AS weight, median(rotary) AS speed, median(pump_rate) AS flow
    FROM section_samples
    WHERE on_bottom AND hole_depth <> -999.25 AND rop > 0 AND wt_on_bit > 0 AND rotary > 0 AND pump_rate > 0
    GROUP BY ALL
    HAVING count(*) >= 10
), fastest AS (
    SELECT *, count(*) OVER band AS well_count, avg(rop) OVER band AS usual_rop, avg(weight) OVER band AS usual_weight,
           avg(speed) OVER band AS usual_speed, avg(flow) OVER band AS usual_flow
    FROM wells
    WHERE well_info_id % 4 <> 0
    WINDOW band AS (PARTITION BY hole_section, depth_from)
    QUALIFY rop >= quantile_cont(rop, 0.75) OVER band AND well_count >= 3
), advice AS (
    SELECT hole_section, depth_from, well_count, usual_rop, usual_weight, usual_speed, usual_flow,
           count(*) AS advised_from,
           (sum(rop) + 2 * usual_rop) / (count(*) + 2) AS expected_rop,
           (sum(weight) + 2 * usual_weight) / (count(*) + 2) AS wt_on_bit,
           (sum(speed) + 2 * usual_speed) / (count(*) + 2) AS rotary,
           (sum(flow) + 2 * usual_flow) / (count(*) + 2) AS pump_rate
    FROM fastest
    GROUP BY hole_section, depth_from, well_count, usual_rop, usual_weight, usual_speed, usual_flow
), trials AS (
    SELECT advice.*, 500 / rop AS hours,
           ((weight - wt_on_bit) / usual_weight) ** 2 + ((speed - rotary) / usual_speed) ** 2
               + ((flow - pump_rate) / usual_flow) ** 2
           < (weight / usual_weight - 1) ** 2 + (speed / usual_speed - 1) ** 2 + (flow / usual_flow - 1) ** 2 - 1e-12
               AS follows
    FROM advice
    LEFT JOIN (FROM wells WHERE well_info_id % 4 = 0) USING (hole_section, depth_from)
)
SELECT hole_section, depth_from, depth_from + 500 AS depth_to, wt_on_bit, rotary, pump_rate, expected_rop, usual_rop,
       well_count, advised_from, count(hours) AS held_out_wells, count(*) FILTER (follows) AS followers,
       avg(hours) FILTER (NOT follows) - avg(hours) FILTER (follows) AS hours_saved
FROM trials
GROUP BY ALL
