"""Reports on lost drilling time and on drilling that falls outside the recorded section windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from boreline.functions.clock import interval_to_hours, zero_if_outage
from boreline.functions.depth import time_depth_point
from boreline.functions.readings import (
    DRILLING,
    ROTATING,
    SLIDING,
    is_finite,
    on_bottom,
)
from boreline.operators.joins import lookup_join
from boreline.operators.percentiles import aggregate_with_percentiles
from boreline.operators.runs import number_runs, run_fragments
from boreline.operators.samples import cast_channels
from boreline.operators.series import aggregate_following, build_sample_series
from boreline.schemas import HOLE_SECTIONS, SENSORS, WELL
from boreline.sources.scratch import checkpoint_snapshot


def build_slide_sheet(traces: DataFrame) -> DataFrame:
    """Return one row per slide, a sequence of consecutive drilling samples in the sliding state.

    A slide continues across pauses and ends when rotation resumes. It extends to the next drilling
    sample, and its ``hours`` exclude gaps longer than 15 minutes.
    """
    drilling = traces.where(on_bottom((ROTATING, SLIDING)) & is_finite("hole_depth"))
    samples = cast_channels(drilling.select(WELL, "timepoint", *SENSORS, "rsub"))
    series = build_sample_series(
        samples, [WELL], later=aggregate_following("min", time_depth_point())
    )
    slices = series.slices()
    sample_intervals = slices.rows.withColumns(
        {
            "in_run": col("rsub") == SLIDING,
            "length": expr(
                f"coalesce(lead(timepoint) {slices.over}, later.timepoint, timepoint) - timepoint"
            ),
            "next_depth": expr(
                f"coalesce(lead(hole_depth) {slices.over}, later.hole_depth, hole_depth)"
            ),
        }
    )
    fragments = run_fragments(
        slices,
        sample_intervals,
        expr("min(timepoint) AS start_ts"),
        expr("min_by(hole_depth, row_no) AS start_depth"),
        expr("max_by(next_depth, row_no) AS end_depth"),
        F.sum(zero_if_outage("length")).alias("length"),
    )
    slides = (
        number_runs(series, fragments)
        .groupBy(WELL, col("run_no").alias("slide_no"))
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("min_by(start_depth, first_no) AS start_depth"),
            expr("max_by(end_depth, first_no) AS end_depth"),
            interval_to_hours(F.sum("length")).alias("hours"),
        )
    )
    return slides.withColumn("footage", expr("end_depth - start_depth"))


def compute_connection_lost_time(
    connections: DataFrame, target_quantile: float = 0.25
) -> DataFrame:
    """Compute connection hours in excess of the fleet target, per well and month.

    The target is the ``target_quantile`` of that month's connection durations across all wells.
    ``connections`` is the output of ``compute_connection_times``.
    """
    monthly = connections.selectExpr(
        WELL, "trunc(to_date(start_ts), 'month') AS month_start", "pause_seconds"
    )
    monthly = checkpoint_snapshot(monthly).frame
    targets = aggregate_with_percentiles(
        monthly, ["month_start"], "pause_seconds", {"target_seconds": target_quantile}
    )
    return (
        lookup_join(monthly, targets, ["month_start"])
        .groupBy(WELL, "month_start", "target_seconds")
        .agg(
            expr("count(*) AS connection_count"),
            expr("avg(pause_seconds) AS mean_seconds"),
            expr(
                "sum(greatest(pause_seconds - target_seconds, 0)) / 3600 AS lost_hours"
            ),
        )
    )


def find_unrecorded_drilling(traces: DataFrame, windows: DataFrame) -> DataFrame:
    """Summarize drilling samples outside all of their well's section windows, per well and date.

    These samples are excluded from profiles and benchmarks until the phase times are corrected.
    ``reason`` is ``no_window``, ``before_first``, ``after_last`` or ``between``.
    """
    section_bounds = [
        expr(
            f"max(if(hole_section = '{section}', {bound}_ts, NULL)) AS {section}_{bound}"
        )
        for section in HOLE_SECTIONS
        for bound in ("start", "end")
    ]
    well_bounds = (
        windows.where("start_ts < end_ts")
        .groupBy(WELL)
        .agg(
            expr("min(start_ts) AS opening"),
            expr("max(end_ts) AS closing"),
            *section_bounds,
        )
    )
    is_in_window = " OR ".join(
        f"{section}_start < timepoint AND timepoint < {section}_end"
        for section in HOLE_SECTIONS
    )
    reason = """CASE WHEN opening IS NULL THEN 'no_window'
                     WHEN timepoint <= opening THEN 'before_first'
                     WHEN timepoint >= closing THEN 'after_last'
                     ELSE 'between' END AS reason"""
    return (
        lookup_join(
            traces.where((col("rsup") == DRILLING) & is_finite("hole_depth")),
            well_bounds,
            [WELL],
            "left",
        )
        .where(f"({is_in_window}) IS NOT TRUE")
        .groupBy(WELL, to_date("timepoint").alias("sample_date"), expr(reason))
        .agg(
            expr("count(*) AS sample_count"),
            expr("min(timepoint) AS first_ts"),
            expr("max(timepoint) AS last_ts"),
            expr("min(hole_depth) AS min_depth"),
            expr("max(hole_depth) AS max_depth"),
        )
    )
