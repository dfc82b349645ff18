"""Replay stored tables through the streaming jobs in micro-batches. Reuse ``output`` to resume a stopped run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.modes import CURVE_LATERAL
from boreline.plans.common import (
    AS_OF,
    HOLE_SIZES,
    resolve_output_folder,
    read_section_windows,
    read_windows,
)
from boreline.sources.tables import DataLocation, read_table
from boreline.streaming.alerts import PressureAlerts
from boreline.streaming.assemblies import LiveAssemblyReport
from boreline.streaming.ingest import SampleIngest
from boreline.streaming.profiles import LiveProfile
from boreline.streaming.progress import (
    DrillingSessions,
    SectionProgress,
    TrailingFootage,
    WellStatus,
)
from boreline.streaming.replay import replay


def stream_traces_ingest(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Ingest samples into a table, deduplicating redelivered readings, and count them per well and date."""
    return replay(
        spark, data, SampleIngest(spark, resolve_output_folder(spark, output, "ingest"))
    )


def stream_well_status(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Track each well's current status and when it last drilled."""
    catalog_df = read_table(spark, data, "well_info")
    return replay(
        spark,
        data,
        WellStatus(spark, resolve_output_folder(spark, output, "status"), catalog_df),
    )


def stream_trailing_24h_footage(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute each well's trailing 24-hour footage at hourly intervals, updating it for late-arriving samples."""
    return replay(
        spark,
        data,
        TrailingFootage(
            spark, resolve_output_folder(spark, output, "trailing-footage")
        ),
    )


def stream_curve_lateral_profile(
    spark: SparkSession,
    data: DataLocation,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the curve and lateral profile as wells are drilled."""
    windows_df = read_windows(spark, data, [CURVE_LATERAL], as_of)
    return replay(
        spark,
        data,
        LiveProfile(
            spark, resolve_output_folder(spark, output, "live-profile"), windows_df
        ),
    )


def stream_drilling_sessions(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Sessionize drilling samples to measure how long rigs drill without interruption."""
    return replay(
        spark,
        data,
        DrillingSessions(spark, resolve_output_folder(spark, output, "sessions")),
    )


def stream_section_progress(
    spark: SparkSession,
    data: DataLocation,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Aggregate progress by day, well and hole section for the daily drilling report."""
    windows_df = read_section_windows(spark, data, as_of)
    return replay(
        spark,
        data,
        SectionProgress(
            spark, resolve_output_folder(spark, output, "section-progress"), windows_df
        ),
    )


def stream_pressure_alerts(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Emit an alert for each hour in which differential pressure spikes while drilling."""
    return replay(
        spark,
        data,
        PressureAlerts(spark, resolve_output_folder(spark, output, "alerts")),
    )


def stream_bha_report(
    spark: SparkSession,
    data: DataLocation,
    hole_sizes: tuple[float, float] = HOLE_SIZES,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update BHA performance metrics for a hole-size range from the document change feed."""
    folder = resolve_output_folder(spark, output, "live-bha-report")
    bha_df = read_table(spark, data, "bha")
    return replay(spark, data, LiveAssemblyReport(spark, folder, bha_df, *hole_sizes))
