"""Individual steps for reading, cleaning, filtering and ordering samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from boreline.functions.readings import is_finite, on_bottom
from boreline.modes import CURVE_LATERAL
from boreline.operators import samples
from boreline.operators.series import build_sample_series
from boreline.plans.common import read_traces, read_windows
from boreline.schemas import MODE_KEY, SAMPLE_ORDER, WELL
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.tables import DataLocation, read_table


def scan_traces(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the raw samples."""
    return read_traces(spark, data)


def cast_channels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cast every reading to double, replacing non-finite values with null."""
    return samples.cast_channels(read_traces(spark, data))


def filter_not_null(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return cleaned samples with a non-null hole depth."""
    return samples.cast_channels(
        read_traces(spark, data).where(is_finite("hole_depth"))
    )


def filter_wells(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return cleaned samples for wells in the catalog."""
    return samples.filter_wells(
        cast_channels(spark, data), read_table(spark, data, "well_info")
    )


def filter_time_range(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return cleaned samples recorded strictly between their well's spud and rig release."""
    windows_df = read_table(spark, data, "well_info").selectExpr(
        WELL, "spud AS start_ts", "rig_release AS end_ts"
    )
    return samples.join_traces_to_windows(
        cast_channels(spark, data), windows_df, labels=[WELL]
    )


def filter_on_bottom(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return cleaned samples recorded while rotating on bottom with the motor under load."""
    is_drilling = on_bottom(min_diff_press=CURVE_LATERAL.min_diff_press)
    return samples.cast_channels(read_traces(spark, data).where(is_drilling))


def join_traces_to_windows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Range-join cleaned samples to drilling windows, returning one row per sample and matching window."""
    return samples.join_traces_to_windows(
        cast_channels(spark, data), read_windows(spark, data)
    )


def order_samples(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign row numbers to each well's cleaned samples, ordered by ``SAMPLE_ORDER``."""
    numbered_df = build_sample_series(cast_channels(spark, data), [WELL]).numbered(
        "sample_no"
    )
    return numbered_df.select(WELL, "sample_no", *SAMPLE_ORDER)


def label_well(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count samples with a valid depth per window and add the well name from the operations records."""
    windows = checkpoint_snapshot(read_windows(spark, data))
    samples_df = samples.depth_samples(read_traces(spark, data), windows)
    return samples.label_well(
        samples_df.groupBy(*MODE_KEY).agg(count("*").alias("sample_count")), windows
    )
