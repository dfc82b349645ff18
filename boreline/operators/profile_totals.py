"""Incremental depth profiles, stored as partial aggregates of smoothed samples per hour and bin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit

from boreline.functions.depth import STAND_FT, depth_bucket
from boreline.operators.joins import lookup_join
from boreline.operators.profile import bin_edges, depth_bounds
from boreline.operators.series import Series, build_sample_series
from boreline.operators.smoothing import SMOOTHING_ROWS, rolling_mean
from boreline.sources.scratch import checkpoint_snapshot


def update_totals(
    series: Series, channels: Sequence[str], previous_totals: DataFrame | None
) -> DataFrame:
    """Compute the sum and count of each smoothed channel per hour and bin of a ``build_bounded_series`` result.

    ``previous_totals`` holds the totals from before new samples were added. Those still valid are reused.
    Bins beyond the last depth are included, since later samples may complete them.
    """
    if previous_totals is None:
        return _totals(series, channels, _smooth_channels(series, channels))
    slice_keys = [*series.keys, "slice"]
    hours = checkpoint_snapshot(_hours_to_smooth(series, previous_totals))
    affected_series = build_sample_series(
        lookup_join(series.rows, hours, slice_keys), series.keys
    )
    recomputed = _totals(
        series,
        channels,
        _smooth_channels(affected_series, channels, "is_stale").where("is_stale"),
    )
    return previous_totals.join(
        hours.where("is_stale").for_join(), slice_keys, "left_anti"
    ).unionByName(recomputed)


def profile_from_totals(
    series: Series, channels: Sequence[str], totals: DataFrame
) -> DataFrame:
    """Compute the ``depth_profile`` of a series from the output of :func:`update_totals`."""
    bins = bin_edges(depth_bounds(series)).join(
        totals.drop("depth_in"), [*series.keys, "bin"], "left"
    )
    means = (
        expr(f"try_divide(sum({name}_total), sum({name}_count)) AS {name}")
        for name in channels
    )
    return bins.groupBy(*series.keys, expr(f"bin * double({STAND_FT}) AS depth")).agg(
        *means
    )


def _smooth_channels(
    series: Series, channels: Sequence[str], *extra_cols: str
) -> DataFrame:
    return rolling_mean(
        series, channels, keeping=["slice", "hole_depth", "depth_in", *extra_cols]
    )


def _totals(series: Series, channels: Sequence[str], smoothed: DataFrame) -> DataFrame:
    binned = smoothed.withColumn(
        "bin", depth_bucket(col("hole_depth"), col("depth_in"))
    )
    return binned.groupBy(*series.keys, "slice", "depth_in", "bin").agg(
        expr("count(*) AS sample_count"),
        *(expr(f"sum({name}) AS {name}_total") for name in channels),
        *(expr(f"count({name}) AS {name}_count") for name in channels),
    )


def _hours_to_smooth(series: Series, previous_totals: DataFrame) -> DataFrame:
    """Return the hours with outdated totals, flagged ``is_stale``, plus the hours in their smoothing lookback.

    An hour is stale if it has new samples or changed bin edges, or if its lookback overlaps an hour that does.
    """
    group_keys = [*series.keys, "slice", "depth_in"]
    look_back = SMOOTHING_ROWS - 1
    hours = series.census.frame.groupBy(*group_keys).agg(
        expr("min(rows_before) + 1 AS first_no"),
        expr("max(rows_before + slice_rows) AS last_no"),
    )
    previous_counts = previous_totals.groupBy(*group_keys).agg(
        expr("sum(sample_count) AS counted")
    )
    asc_window, desc_window = (
        Window.partitionBy(*series.keys).orderBy(sort_func("slice"))
        for sort_func in (asc, desc)
    )
    last_changed_row = expr(
        "max(if(counted <=> last_no - first_no + 1, NULL, last_no))"
    ).over(asc_window)
    next_stale_row = expr("min(if(is_stale, first_no, NULL))").over(desc_window)
    return (
        hours.join(previous_counts, group_keys, "left")
        .withColumn(
            "is_stale",
            coalesce(col("first_no") - last_changed_row <= look_back, lit(False)),
        )
        .withColumn("is_needed", next_stale_row - col("last_no") <= look_back)
        .where("is_needed")
        .select(*group_keys, "is_stale")
    )
