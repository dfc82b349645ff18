"""Drilling progress over time: rolling footage, monthly leaderboards and days versus depth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead

from boreline.functions.clock import period_start
from boreline.functions.depth import time_depth_point
from boreline.functions.readings import is_finite
from boreline.operators.footage import DAY_ROWS, depth_progress
from boreline.operators.joins import lookup_join
from boreline.operators.ranking import first_per_group, top_per_group
from boreline.operators.samples import Windows, label_well
from boreline.operators.series import (
    aggregate_following,
    slice_series,
    build_sample_series,
)
from boreline.schemas import MODE_KEY, WELL
from boreline.sources.scratch import write_snapshot

# Small enough to produce a result on short or downsampled series.
SHORT_LAG_ROWS = 120


def compute_depth_progress(
    samples: DataFrame, day_rows: int = DAY_ROWS, short_lag_rows: int = SHORT_LAG_ROWS
) -> DataFrame:
    """Compute the depth gain at each window sample over a day's worth of rows and over a short lag."""
    progress = depth_progress(
        build_sample_series(samples, MODE_KEY), [day_rows, short_lag_rows]
    )
    gain_exprs = (
        f"progress_{day_rows} AS progress_day",
        f"progress_{short_lag_rows} AS progress_short",
    )
    return progress.selectExpr(
        *MODE_KEY, "sample_no", "timepoint", "hole_depth", *gain_exprs
    )


def compute_best_24h_footage(
    samples: DataFrame, keys: Sequence[str] = MODE_KEY
) -> DataFrame:
    """Compute each window's maximum rolling 24-hour depth gain and the gain over the next 24 hours.

    Duplicate timepoints use their maximum depth. Gain is measured from the earliest timepoint in the
    preceding 24 hours, so downsampling, duplicates and outages do not extend the lookback.
    """
    keys = list(keys)
    samples = write_snapshot(_select_candidate_samples(samples, keys)).frame
    gains = _with_24h_lookback(samples, keys).withColumn(
        "max_footage", expr("end_depth - start_depth")
    )
    best_footage = first_per_group(
        gains, keys, [desc("max_footage"), "to_ts", desc("end_depth")]
    )
    next_day_samples = lookup_join(samples, best_footage, keys).where(
        "timepoint BETWEEN to_ts AND to_ts + INTERVAL 1 DAY"
    )
    next_footage = F.max(time_depth_point())["hole_depth"] - col("end_depth")
    summary_columns = ("max_footage", "from_ts", "to_ts", "start_depth", "end_depth")
    return next_day_samples.groupBy(*keys, *summary_columns).agg(
        next_footage.alias("next_footage")
    )


def _select_candidate_samples(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Select samples that could end the best 24-hour period (``can_win``) and those a day before or after.

    Hourly depth ranges give lower and upper bounds on each hour's maximum gain. Hours whose upper bound
    is below another hour's lower bound are pruned, which usually leaves a few hours per window to sort.
    """
    hourly = samples.withColumn("hour", period_start("timepoint", "1 hour"))
    depth_ranges = hourly.groupBy(*keys, "hour").agg(
        expr("min(hole_depth) AS low"), expr("max(hole_depth) AS high")
    )

    def get_boundary_hour(window_func: str, frame: str) -> Column:
        window_spec = (
            f"PARTITION BY {', '.join(keys)} ORDER BY hour RANGE BETWEEN {frame}"
        )
        return expr(f"{window_func}(struct(hour, low, high)) OVER ({window_spec})")

    # The lookback or lookahead sample is in the hourly bucket 24 hours away, or else the farthest one within 23 hours.
    with_boundaries = depth_ranges.select(
        *keys,
        "hour",
        "high",
        *(
            get_boundary_hour(
                "first", f"INTERVAL {n} HOURS PRECEDING AND CURRENT ROW"
            ).alias(f"back_{n}")
            for n in (23, 24)
        ),
        *(
            get_boundary_hour(
                "last", f"CURRENT ROW AND INTERVAL {n} HOURS FOLLOWING"
            ).alias(f"ahead_{n}")
            for n in (23, 24)
        ),
    )
    max_lower_bound = F.max(expr("high - greatest(back_23.high, back_24.high)")).over(
        Window.partitionBy(*keys)
    )
    candidates = with_boundaries.withColumn("assured", max_lower_bound).where(
        "high - least(back_23.low, back_24.low) >= assured"
    )
    related_hours = "explode(array(hour, back_23.hour, back_24.hour, ahead_23.hour, ahead_24.hour)) AS related"
    required_hours = (
        candidates.selectExpr(*keys, "hour AS contender", related_hours)
        .groupBy(*keys, col("related").alias("hour"))
        .agg(expr("bool_or(related = contender) AS can_win"))
    )
    return lookup_join(hourly, required_hours, [*keys, "hour"]).drop("hour")


def _with_24h_lookback(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Match each candidate to the earliest sample in the preceding 24 hours.

    Implemented as a forward as-of join: a copy of each candidate is shifted back one day and matched to the next sample.
    """
    events = samples.selectExpr(
        "*",
        "-hole_depth AS height",
        "stack(2, timepoint, true, timepoint - INTERVAL 1 DAY, false) AS (placed_at, is_point)",
    ).where("is_point OR can_win")
    point_expr = "if(is_point, struct(timepoint, height), NULL)"
    order_by = ["placed_at", "is_point", "height"]
    hour_bucket = period_start("placed_at", "1 hour")
    slices = slice_series(
        events,
        keys,
        order_by,
        hour_bucket,
        later_point=aggregate_following("min", point_expr),
    ).slices()
    return (
        slices.rows.withColumn(
            "origin",
            expr(
                f"coalesce(lead({point_expr}) IGNORE NULLS {slices.over}, later_point)"
            ),
        )
        .where("NOT is_point")
        .selectExpr(
            *keys,
            "origin.timepoint AS from_ts",
            "timepoint AS to_ts",
            "-origin.height AS start_depth",
            "hole_depth AS end_depth",
        )
    )


def build_footage_leaderboard(
    best_footage: DataFrame, windows: Windows, places: int = 10
) -> DataFrame:
    """Return the top :func:`compute_best_24h_footage` rows per month and mode, flagging fleet records.

    ``is_record`` can be computed from the top rows alone: they include each month's maximum, and any
    row that precedes a top row in the same month with equal or greater footage.
    """
    monthly = best_footage.withColumn(
        "month_start", expr("trunc(to_date(to_ts), 'month')")
    )
    top_rows = top_per_group(
        monthly,
        ["phase_mode", "month_start"],
        [desc("max_footage"), "to_ts", WELL],
        places,
    )
    preceding_window = """PARTITION BY phase_mode ORDER BY to_ts
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"""
    flagged = top_rows.withColumn(
        "is_record",
        expr(
            f"coalesce(max_footage > max(max_footage) OVER ({preceding_window}), true)"
        ),
    )
    return label_well(flagged, windows).select(
        "phase_mode",
        "month_start",
        "place",
        WELL,
        "well_name",
        "max_footage",
        "to_ts",
        "is_record",
    )


def compute_days_versus_depth(traces: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute depth reached and footage drilled per day since spud, including days without samples."""
    spuds = catalog.where("spud IS NOT NULL").select(WELL, "spud")
    daily_stats = (
        lookup_join(traces.where(is_finite("hole_depth")), spuds, [WELL])
        .where("timepoint >= spud")
        .groupBy(WELL, expr("extract(DAY FROM timepoint - spud) + 1 AS sampled_day"))
        .agg(
            expr("count(*) AS samples"),
            expr("min(hole_depth) AS low"),
            expr("max(hole_depth) AS high"),
        )
    )
    day_window = Window.partitionBy(WELL).orderBy("sampled_day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    progress = daily_stats.withColumns(
        {
            "depth_reached": F.max("high").over(day_window),
            "depth_before": coalesce(F.max("high").over(preceding_window), "low"),
            "last_idle_day": coalesce(
                lead("sampled_day").over(day_window) - 1, "sampled_day"
            ),
        }
    )
    return progress.withColumn(
        "day_no", expr("explode(sequence(sampled_day, last_idle_day))")
    ).selectExpr(
        WELL,
        "day_no",
        "if(day_no = sampled_day, samples, 0) AS sample_count",
        "depth_reached",
        "if(day_no = sampled_day, depth_reached - depth_before, 0) AS footage",
    )
