"""Time accounting queries based on rig-state codes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.analytics import activity, lost_time
from boreline.plans.common import (
    AS_OF,
    resolve_output_folder,
    read_section_windows,
    read_traces,
)
from boreline.sources.parquet import overwrite_table
from boreline.sources.tables import DataLocation


def rig_state_hours(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute daily hours per well by activity: rotating, sliding, connections, circulating, tripping and other."""
    return activity.rig_state_hours(read_traces(spark, data))


def connection_times(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the duration of each pipe connection, from when drilling stops until it resumes."""
    return activity.compute_connection_times(read_traces(spark, data))


def connection_lost_time(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute connection hours in excess of the fleet's fastest quartile, per well and month."""
    return lost_time.compute_connection_lost_time(connection_times(spark, data))


def slide_sheet(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each slide interval with its depths and hours, to show where steering slowed drilling."""
    return lost_time.build_slide_sheet(read_traces(spark, data))


def section_performance(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the BHA report's six metrics from sensor samples, per well and hole section."""
    return activity.compute_section_performance(
        read_traces(spark, data), read_section_windows(spark, data, as_of)
    )


def traces_dashboard_rollup(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Aggregate samples into ten-minute buckets and write the rollup table for dashboards."""
    return overwrite_table(
        activity.build_dashboard_rollup(read_traces(spark, data)),
        resolve_output_folder(spark, output, "rollup"),
    )
