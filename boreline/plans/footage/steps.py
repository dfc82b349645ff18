"""Intermediate steps of the best 24-hour footage calculation, for both modes and both default lags."""

from pyspark.sql import DataFrame, SparkSession

from boreline.operators import footage
from boreline.operators.samples import depth_samples
from boreline.operators.series import Series, build_sample_series
from boreline.plans.common import read_traces, read_windows
from boreline.plans.footage.queries import LAGS
from boreline.schemas import MODE_KEY
from boreline.sources.tables import DataLocation


def _depths(spark: SparkSession, data: DataLocation) -> Series:
    return build_sample_series(
        depth_samples(read_traces(spark, data), read_windows(spark, data)), MODE_KEY
    )


def _select_sample_measure(progress: DataFrame, measure: str) -> DataFrame:
    return progress.select(
        *MODE_KEY, "sample_no", "hole_depth", *(f"{measure}_{lag}" for lag in LAGS)
    )


def depth_before(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the lagged depth for each sample in a phase window."""
    return _select_sample_measure(
        footage.depth_progress(_depths(spark, data), LAGS), "depth_before"
    )


def depth_after(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the lead depth for each sample in a phase window, falling back to the window's last depth."""
    return _select_sample_measure(
        footage.depth_progress(_depths(spark, data), LAGS, look_ahead=True),
        "depth_after",
    )


def depth_progress(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the depth gain over the lag for each sample in a phase window."""
    return _select_sample_measure(
        footage.depth_progress(_depths(spark, data), LAGS), "progress"
    )


def argmax_progress(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the first sample with the maximum depth gain in each phase window."""
    return footage.argmax_progress(_depths(spark, data), LAGS)


def max_progress(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the maximum depth gain in each phase window."""
    return argmax_progress(spark, data).select(*MODE_KEY, "lag_rows", "max_footage")


def footage_between(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the footage between the end of the best interval and the end of the following interval."""
    best_intervals = footage.argmax_progress(
        _depths(spark, data), LAGS, look_ahead=True
    )
    return best_intervals.select(
        *MODE_KEY, "lag_rows", "end_depth", "next_end_depth", "next_footage"
    )
