-- uses: run_records
WITH flat AS (
    SELECT * EXCLUDE (run), run.sections,
           run.footageDrilled.section."all" AS overall_footage_drilled,
           run.avgRop.section."all" AS overall_avg_rop,
           run.rotatingROP.section."all" AS overall_rotating_rop,
           run.slidingROP.section."all" AS overall_sliding_rop,
           run.effectiveROP.section."all" AS overall_effective_rop,
           run.slidePercentage.section."all" AS overall_slide_percentage,
           run.footageDrilled.section.surface AS surface_footage_drilled,
           run.avgRop.section.surface AS surface_avg_rop,
           run.rotatingROP.section.surface AS surface_rotating_rop,
           run.slidingROP.section.surface AS surface_sliding_rop,
           run.effectiveROP.section.surface AS surface_effective_rop,
           run.slidePercentage.section.surface AS surface_slide_percentage,
           run.footageDrilled.section.intermediate AS intermediate_footage_drilled,
           run.avgRop.section.intermediate AS intermediate_avg_rop,
           run.rotatingROP.section.intermediate AS intermediate_rotating_rop,
           run.slidingROP.section.intermediate AS intermediate_sliding_rop,
           run.effectiveROP.section.intermediate AS intermediate_effective_rop,
           run.slidePercentage.section.intermediate AS intermediate_slide_percentage,
           run.footageDrilled.section.curve AS curve_footage_drilled,
           run.avgRop.section.curve AS curve_avg_rop,
           run.rotatingROP.section.curve AS curve_rotating_rop,
           run.slidingROP.section.curve AS curve_sliding_rop,
           run.effectiveROP.section.curve AS curve_effective_rop,
           run.slidePercentage.section.curve AS curve_slide_percentage,
           run.footageDrilled.section."lateral" AS lateral_footage_drilled,
           run.avgRop.section."lateral" AS lateral_avg_rop,
           run.rotatingROP.section."lateral" AS lateral_rotating_rop,
           run.slidingROP.section."lateral" AS lateral_sliding_rop,
           run.effectiveROP.section."lateral" AS lateral_effective_rop,
           run.slidePercentage.section."lateral" AS lateral_slide_percentage
    FROM run_records
)
SELECT uid, record_no, bha_id, bha_name, md_start, md_end, sections,
       nullif(nullif(nullif(COLUMNS('^(overall|surface|intermediate|curve|lateral)_.*'), 'NaN'), 'inf'), '-inf') AS '\0'
FROM flat
