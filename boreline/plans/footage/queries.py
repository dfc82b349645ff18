"""Queries for best 24-hour footage and daily footage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.analytics import progress
from boreline.modes import CURVE_LATERAL, INTERMEDIATE
from boreline.operators import footage
from boreline.operators.samples import depth_samples
from boreline.plans.common import AS_OF, read_traces, read_windows
from boreline.schemas import WELL
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.tables import DataLocation, read_tables

LAGS = (footage.DAY_ROWS, progress.SHORT_LAG_ROWS)


def intermediate_best_footage(
    spark: SparkSession,
    data: DataLocation,
    lag_rows: int | Sequence[int] = LAGS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each well's best 24-hour footage in its intermediate section, using row-based windows."""
    samples = depth_samples(
        read_traces(spark, data), read_windows(spark, data, [INTERMEDIATE], as_of)
    )
    return footage.best_24h_footage(samples, lag_rows, keys=[WELL])


def curve_lateral_best_footage(
    spark: SparkSession,
    data: DataLocation,
    lag_rows: int | Sequence[int] = LAGS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each well's best and following 24-hour footage in the curve and lateral, using row-based windows."""
    samples = depth_samples(
        read_traces(spark, data), read_windows(spark, data, [CURVE_LATERAL], as_of)
    )
    return footage.next_24h_footage(samples, lag_rows, keys=[WELL])


def best_24h_footage(
    spark: SparkSession,
    data: DataLocation,
    lag_rows: int | Sequence[int] = LAGS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the best 24-hour footage for both modes in one pass, using row-based windows."""
    samples = depth_samples(
        read_traces(spark, data), read_windows(spark, data, as_of=as_of)
    )
    return footage.best_24h_footage(samples, lag_rows)


def next_24h_footage(
    spark: SparkSession,
    data: DataLocation,
    lag_rows: int | Sequence[int] = LAGS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the best and following 24-hour footage for both modes in one pass, using row-based windows."""
    samples = depth_samples(
        read_traces(spark, data), read_windows(spark, data, as_of=as_of)
    )
    return footage.next_24h_footage(samples, lag_rows)


def depth_progress_series(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the rolling depth gain at each sample in a phase window, for charting progress over time."""
    samples = depth_samples(
        read_traces(spark, data), read_windows(spark, data, as_of=as_of)
    )
    return progress.compute_depth_progress(samples)


def best_24h_footage_by_clock(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the best and following 24-hour footage by timestamp, which is robust to downsampling and gaps."""
    samples = depth_samples(
        read_traces(spark, data), read_windows(spark, data, as_of=as_of)
    )
    return progress.compute_best_24h_footage(samples)


def footage_leaderboard(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the top ten 24-hour footages per month and mode, flagging those that set a fleet record."""
    windows = checkpoint_snapshot(read_windows(spark, data, as_of=as_of))
    best_footage = progress.compute_best_24h_footage(
        depth_samples(read_traces(spark, data), windows)
    )
    return progress.build_footage_leaderboard(best_footage, windows)


def days_versus_depth(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the depth reached and footage drilled per well for each day since spud."""
    return progress.compute_days_versus_depth(
        *read_tables(spark, data, "traces", "well_info")
    )
