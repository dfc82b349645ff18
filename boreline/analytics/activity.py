"""Rig activity analytics derived from the state codes of sensor samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from boreline.functions.clock import (
    OUTAGE_SECONDS,
    interval_to_hours,
    interval_to_seconds,
    period_start,
    seconds_interval,
    zero_if_outage,
)
from boreline.functions.depth import time_depth_point
from boreline.functions.readings import (
    CONNECTION,
    DRILLING,
    ROTATING,
    SLIDING,
    TRIPPING,
    activity,
    is_finite,
    on_bottom,
)
from boreline.operators.runs import number_runs, run_fragments
from boreline.operators.samples import Windows, cast_channels, section_samples
from boreline.operators.series import (
    aggregate_following,
    slice_series,
    build_sample_series,
)
from boreline.schemas import CHANNELS, SECTION_KEY, SENSORS, WELL
from boreline.sources.scratch import checkpoint_snapshot


def rig_state_hours(traces: DataFrame) -> DataFrame:
    """Aggregate sample counts and hours by well, date and activity.

    A sample's duration is the time to the well's next sample, or zero if that gap is an outage.
    """
    samples = cast_channels(traces.drop("loaded_at"))
    slices = build_sample_series(
        samples, [WELL], later_ts=aggregate_following("min", "timepoint")
    ).slices()
    duration = expr(f"coalesce(lead(timepoint) {slices.over}, later_ts) - timepoint")
    return (
        slices.rows.withColumn("length", duration)
        .groupBy(
            WELL,
            to_date("timepoint").alias("sample_date"),
            activity().alias("activity"),
        )
        .agg(
            count("*").alias("sample_count"),
            interval_to_hours(F.sum(zero_if_outage("length"))).alias("total_hours"),
        )
    )


def compute_connection_times(traces: DataFrame) -> DataFrame:
    """Return each pause between two drilling samples that contains a connection and no tripping."""
    samples = cast_channels(
        traces.where(is_finite("rsup")).select(WELL, "timepoint", *SENSORS, "rsup")
    )
    series = build_sample_series(
        samples, [WELL], later_ts=aggregate_following("min", "timepoint")
    )
    slices = series.slices()
    next_ts = expr(f"coalesce(lead(timepoint) {slices.over}, later_ts)")
    fragments = run_fragments(
        slices,
        slices.rows.withColumns(
            {"in_run": col("rsup") != DRILLING, "next_ts": next_ts}
        ),
        expr("min(timepoint) AS start_ts"),
        expr("max(next_ts) AS end_ts"),
        expr("min_by(hole_depth, row_no) AS hole_depth"),
        expr(f"bool_or(rsup = {CONNECTION}) AS has_connection"),
        expr(
            f"bool_or(rsup = {TRIPPING} OR row_no IN (1, series_rows)) AS is_excluded"
        ),
    )
    pauses = (
        number_runs(series, fragments)
        .groupBy(WELL, "run_no")
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("max(end_ts) AS end_ts"),
            expr("min_by(hole_depth, first_no) AS hole_depth"),
            expr(
                "bool_or(has_connection) AND NOT bool_or(is_excluded) AS is_connection"
            ),
        )
    )
    connections = checkpoint_snapshot(pauses.where("is_connection")).frame
    numbered = slice_series(
        connections, [WELL], ["run_no"], to_date("start_ts")
    ).numbered("connection_no")
    pause_seconds = interval_to_seconds(expr("end_ts - start_ts")).alias(
        "pause_seconds"
    )
    return numbered.select(
        WELL, "connection_no", "start_ts", "end_ts", pause_seconds, "hole_depth"
    )


def compute_section_performance(traces: DataFrame, windows: Windows) -> DataFrame:
    """Compute the six assembly report metrics per section window from deltas between consecutive samples.

    Each delta is attributed to the earlier sample's activity. Deltas that span an outage are ignored.
    """
    samples = cast_channels(
        section_samples(
            traces.where(is_finite("hole_depth")).drop("loaded_at"), windows
        )
    )
    slices = build_sample_series(
        samples, SECTION_KEY, later=aggregate_following("min", time_depth_point())
    ).slices()

    def delta_to_next(column: str) -> Column:
        return expr(
            f"coalesce(lead({column}) {slices.over}, later.{column}) - {column}"
        )

    deltas = slices.rows.select(
        *SECTION_KEY,
        activity().alias("activity"),
        delta_to_next("timepoint").alias("length"),
        greatest(delta_to_next("hole_depth"), lit(0.0)).alias("feet"),
    ).where(col("length") <= seconds_interval(OUTAGE_SECONDS))

    def sum_for_activities(column: str, *activities: str) -> Column:
        return F.sum(when(col("activity").isin(*activities), col(column)))

    def compute_rop(*activities: str) -> Column:
        return try_divide(
            sum_for_activities("feet", *activities),
            interval_to_hours(sum_for_activities("length", *activities)),
        )

    footage = sum_for_activities("feet", "rotating", "sliding")
    metrics = deltas.groupBy(*SECTION_KEY).agg(
        footage.alias("footage_drilled"),
        compute_rop("rotating", "sliding").alias("avg_rop"),
        compute_rop("rotating").alias("rotating_rop"),
        compute_rop("sliding").alias("sliding_rop"),
        try_divide(footage, interval_to_hours(F.sum("length"))).alias("effective_rop"),
        try_divide(
            100 * coalesce(sum_for_activities("feet", "sliding"), lit(0.0)), footage
        ).alias("slide_percentage"),
    )
    return metrics.where("footage_drilled IS NOT NULL")


def build_dashboard_rollup(
    traces: DataFrame, interval: str = "10 minutes"
) -> DataFrame:
    """Aggregate sample counts, latest depth and on-bottom channel means by well and time interval."""
    return (
        cast_channels(traces)
        .withColumns(
            {
                "interval_start": period_start("timepoint", interval),
                "is_on_bottom": on_bottom(),
            }
        )
        .groupBy("interval_start", WELL)
        .agg(
            expr("count(*) AS sample_count"),
            expr("count_if(is_on_bottom) AS on_bottom_count"),
            F.max(when(expr("hole_depth IS NOT NULL"), time_depth_point()))[
                "hole_depth"
            ].alias("end_depth"),
            *(
                expr(f"avg({channel}) FILTER (WHERE is_on_bottom) AS {channel}")
                for channel in CHANNELS
            ),
        )
        .select(
            WELL,
            "interval_start",
            "sample_count",
            "on_bottom_count",
            "end_depth",
            *CHANNELS,
        )
    )


def stratified_sample(traces: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample ``size`` rotating and ``size`` sliding rows per well, keeping all rows of smaller strata.

    Uses systematic sampling: rows are evenly spaced in sample order from a seeded offset. Rows in a
    stratum have equal selection probability, and the result covers the well's timeline and is deterministic.
    """
    stratum_keys = (WELL, "activity")
    drilling = traces.where(on_bottom((ROTATING, SLIDING)))
    samples = cast_channels(
        drilling.select(WELL, activity().alias("activity"), "timepoint", *SENSORS)
    )
    series = build_sample_series(samples, stratum_keys).deriving(
        {
            "start": expr(
                f"pmod(xxhash64({', '.join(stratum_keys)}, {int(seed)}), series_rows)"
            )
        }
    )

    def cumulative_draws(row_count_expr: str) -> Column:
        return expr(
            f"(({row_count_expr}) * least({int(size)}, series_rows) + start) div series_rows"
        )

    slice_has_draw = cumulative_draws("rows_before + slice_rows") > cumulative_draws(
        "rows_before"
    )
    sampled = (
        series.where(slice_has_draw)
        .numbered("row_no")
        .where(cumulative_draws("row_no") > cumulative_draws("row_no - 1"))
    )
    return sampled.select(
        *stratum_keys,
        cumulative_draws("row_no").cast("int").alias("draw_no"),
        col("series_rows").alias("stratum_size"),
        "timepoint",
        "hole_depth",
        "rop",
        "wt_on_bit",
        "rotary",
    )
