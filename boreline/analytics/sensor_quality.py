"""Detect sensor data quality issues that distort profiles and footage, and forward-fill short dropouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lag, lead, least, when

from boreline.functions.clock import (
    OUTAGE_SECONDS,
    interval_to_seconds,
    period_start,
    seconds_interval,
)
from boreline.functions.depth import time_depth_point
from boreline.functions.readings import (
    NO_READING_SENTINEL,
    is_valid_reading,
    is_finite,
    on_bottom,
)
from boreline.operators.joins import lookup_join
from boreline.operators.runs import number_runs, run_fragments
from boreline.operators.samples import cast_channels
from boreline.operators.series import (
    SLICE_SECONDS,
    Series,
    aggregate_preceding,
    build_sample_series,
)
from boreline.schemas import CHANNELS, SAMPLE_ORDER, SENSORS, WELL

# Channels that always fluctuate while drilling. Rotary speed and pump rate are set points, so they are excluded.
MEASURED_CHANNELS = ("rop", "diff_press", "pressure", "ctor", "wt_on_bit")


def find_trace_gaps(traces: DataFrame, min_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Return gaps longer than ``min_seconds`` and the unrecorded footage drilled during each.

    Such a gap cannot fit inside a tumbling window of that length, so only each window's first and
    last timepoints are needed and the raw samples are never shuffled.
    """
    periods = (
        cast_channels(traces.select(WELL, "timepoint", "hole_depth"))
        .withColumn("period", period_start("timepoint", f"{min_seconds} seconds"))
        .groupBy("period", WELL)
        .agg(
            expr(
                "min(struct(timepoint, hole_depth IS NULL AS is_missing, -hole_depth AS height)) AS opening"
            ),
            F.max(time_depth_point()).alias("closing"),
        )
    )
    gap = expr("resumed.timepoint - closing.timepoint")
    return (
        periods.withColumn(
            "resumed", lead("opening").over(Window.partitionBy(WELL).orderBy("period"))
        )
        .where(gap > seconds_interval(min_seconds))
        .select(
            WELL,
            expr("closing.timepoint AS gap_start"),
            expr("resumed.timepoint AS gap_end"),
            interval_to_seconds(gap).alias("gap_seconds"),
            expr("closing.hole_depth AS depth_before"),
            expr("-resumed.height AS depth_after"),
            expr("-resumed.height - closing.hole_depth AS unseen_ft"),
        )
    )


def summarize_channel_quality(traces: DataFrame) -> DataFrame:
    """Return missing-value counts by type and summary statistics of valid values, per well and sensor."""

    def channel_stats_sql(col_name: str) -> str:
        return f"""struct(
            '{col_name}' AS channel,
            count(*) - count({col_name}) AS null_count,
            count_if(isnan({col_name})) AS nan_count,
            count_if(abs({col_name}) = double('inf')) AS infinite_count,
            count_if({col_name} = {NO_READING_SENTINEL}D) AS no_reading_count,
            count(valid_{col_name}) AS valid_count,
            min(valid_{col_name}) AS min_value,
            max(valid_{col_name}) AS max_value,
            avg(valid_{col_name}) AS mean_value)"""

    return (
        traces.withColumns(
            {
                f"valid_{name}": when(is_valid_reading(name), col(name))
                for name in SENSORS
            }
        )
        .groupBy(WELL)
        .agg(expr(f"array({', '.join(map(channel_stats_sql, SENSORS))}) AS sensors"))
        .select(WELL, inline("sensors"))
    )


def find_frozen_sensor_runs(
    traces: DataFrame,
    channels: Sequence[str] = MEASURED_CHANNELS,
    min_samples: int = 10,
    min_seconds: int = 1800,
) -> DataFrame:
    """Return runs of consecutive on-bottom samples in which a channel's value is constant."""
    # Sensors that sort after the last checked channel only break ties between samples that are equivalent here.
    sensors = SENSORS[: max(map(SENSORS.index, channels)) + 1]
    series = build_sample_series(
        cast_channels(traces.where(on_bottom()).select(WELL, "timepoint", *sensors)),
        [WELL],
    )
    slices = series.slices()
    flagged = slices.rows.withColumns(
        {"row_no": slices.position}
        | {
            f"{name}_starts": expr(f"NOT {name} <=> lag({name}) {slices.over}")
            for name in channels
        }
        | {
            f"{name}_ends": expr(f"NOT {name} <=> lead({name}) {slices.over}")
            for name in channels
        }
    )
    # Keep only the first and last row of each run. Single-row runs matter only at a slice boundary.
    at_slice_boundary = "row_no IN (rows_before + 1, rows_before + slice_rows)"
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_starts, {name}_ends" for name in channels
    )
    run_boundaries = flagged.selectExpr(
        *slices.partition,
        "row_no",
        "timepoint",
        f"{at_slice_boundary} AS at_edge",
        f"stack({len(channels)}, {stack_args}) AS (channel, stuck_value, starts, ends)",
    ).where("stuck_value IS NOT NULL AND (starts <> ends OR at_edge)")

    def value_at_run_start(col_name: str) -> Column:
        channel_window = Window.partitionBy(*slices.partition, "channel").orderBy(
            "row_no"
        )
        return when(col("starts"), col(col_name)).otherwise(
            lag(col_name).over(channel_window)
        )

    meets_min_duration = expr("end_ts - start_ts") >= seconds_interval(min_seconds)
    fragments = (
        run_boundaries.withColumns(
            {
                "first_no": value_at_run_start("row_no"),
                "start_ts": value_at_run_start("timepoint"),
                "from_edge": value_at_run_start("at_edge"),
            }
        )
        .withColumnsRenamed({"row_no": "last_no", "timepoint": "end_ts"})
        .where(col("ends") & (expr("from_edge OR at_edge") | meets_min_duration))
        .drop("starts", "ends", "from_edge", "at_edge")
    )
    return (
        number_runs(series, fragments, within=["channel"], label="stuck_value")
        .groupBy(WELL, "channel", "run_no")
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("max(end_ts) AS end_ts"),
            expr("min(stuck_value) AS stuck_value"),
            expr("max(last_no) - min(first_no) + 1 AS sample_count"),
        )
        .where(meets_min_duration & (col("sample_count") >= min_samples))
        .drop("run_no")
    )


def find_depth_reversals(traces: DataFrame, tolerance_ft: float = 2.0) -> DataFrame:
    """Return episodes in which hole depth is more than ``tolerance_ft`` shallower than its running maximum."""
    samples = traces.where(is_finite("hole_depth")).select(
        WELL, "timepoint", "hole_depth"
    )
    series = build_sample_series(
        samples, [WELL], earlier_peak=aggregate_preceding("max", "hole_depth")
    )
    slices = series.slices()
    with_running_max = slices.rows.withColumn(
        "peak", expr(f"greatest(max(hole_depth) {slices.so_far}, earlier_peak)")
    )
    fragments = run_fragments(
        slices,
        with_running_max.withColumn("in_run", expr("peak - hole_depth") > tolerance_ft),
        expr("min(timepoint) AS start_ts"),
        expr("max(timepoint) AS end_ts"),
        expr("max(peak) AS peak_depth"),
        expr("max(peak - hole_depth) AS max_setback"),
    )
    return (
        number_runs(series, fragments)
        .groupBy(WELL, col("run_no").alias("episode_no"))
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("max(end_ts) AS end_ts"),
            expr("max(last_no) - min(first_no) + 1 AS sample_count"),
            expr("max(peak_depth) AS peak_depth"),
            expr("max(max_setback) AS max_setback"),
        )
    )


def fill_dropouts(
    traces: DataFrame, max_age_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Number all samples and forward-fill invalid readings with values at most ``max_age_seconds`` old."""
    samples = cast_channels(traces.select(WELL, "timepoint", *SENSORS))
    series = _with_last_good_readings(
        build_sample_series(samples, [WELL]), max_age_seconds
    )
    slices = series.bare_slices()

    # Find each channel's last valid value and its timestamp within the slice, falling back to earlier slices.
    in_slice_exprs, carryover_exprs = {}, {}
    for name in CHANNELS:
        for target_col, source_col in (
            (f"{name}_last", name),
            (f"{name}_last_ts", "timepoint"),
        ):
            in_slice_exprs[target_col] = expr(
                f"last(if({name} <> {NO_READING_SENTINEL}D, {source_col}, NULL)) IGNORE NULLS {slices.so_far}"
            )
            carryover_exprs[f"{target_col}_before"] = expr(
                f"{name}_carried.{source_col}"
            )
    with_slice_values = slices.rows.withColumns(
        {"row_no": expr(f"row_number() {slices.over}"), **in_slice_exprs}
    )
    with_fill_values = (
        series.deriving(carryover_exprs)
        .with_census(with_slice_values)
        .withColumns(
            {
                target_col: expr(f"coalesce({target_col}, {target_col}_before)")
                for target_col in in_slice_exprs
            }
            | {
                "sample_no": expr("rows_before + row_no"),
                "oldest_usable": col("timepoint") - seconds_interval(max_age_seconds),
            }
        )
    )
    filled_flags = [
        f"if({name}_last_ts >= oldest_usable AND NOT {name} <=> {name}_last, 1, 0)"
        for name in CHANNELS
    ]
    return with_fill_values.selectExpr(
        WELL,
        "sample_no",
        "timepoint",
        "hole_depth",
        *(
            f"if({name}_last_ts >= oldest_usable, {name}_last, NULL) AS {name}"
            for name in CHANNELS
        ),
        f"{' + '.join(filled_flags)} AS filled_count",
    )


def _with_last_good_readings(series: Series, max_age_seconds: int) -> Series:
    """Add ``<channel>_carried`` to each slice: the last earlier sample that is a forward-fill candidate."""

    def if_valid_sql(channel: str, value_sql: str) -> str:
        return f"if({channel} <> {NO_READING_SENTINEL}D, {value_sql}, NULL)"

    def sort_key_sql(channel: str) -> str:
        return f"struct({', '.join(SAMPLE_ORDER[: SAMPLE_ORDER.index(channel) + 1])})"

    # Only readings near the end of an hourly slice are recent enough to fill values in the next hour.
    recent_rows = series.rows.where(
        f"part > 0 OR timepoint >= slice + INTERVAL '{SLICE_SECONDS - max_age_seconds}' SECOND"
    )
    slice_keys = [*series.slicing, *series.keys]
    last_valid_times = (
        F.max(expr(if_valid_sql(name, "timepoint"))) for name in CHANNELS
    )
    cutoffs = recent_rows.groupBy(*slice_keys).agg(
        least(*last_valid_times).alias("closing_ts")
    )
    candidates = lookup_join(recent_rows, cutoffs, slice_keys).where(
        "timepoint >= closing_ts"
    )
    carryover_aggs = {
        f"{name}_carried": aggregate_preceding(
            "max", if_valid_sql(name, sort_key_sql(name))
        )
        for name in CHANNELS
    }
    return series.carrying(candidates, **carryover_aggs)
