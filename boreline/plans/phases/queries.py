"""Drilling phases and the time windows derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.jobs.inputs import read_phases
from boreline.modes import CURVE_LATERAL, INTERMEDIATE
from boreline.operators import phases
from boreline.plans.common import AS_OF, read_section_windows, read_windows
from boreline.sources.tables import DataLocation


def drill_phases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each catalog well's original drilling phases, flagging those dated long before spud as stale."""
    return phases.drill_phases(read_phases(spark, data))


def phase_windows(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each well's time window for both modes."""
    return read_windows(spark, data, as_of=as_of)


def intermediate_windows(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the time window of each well's first intermediate phase."""
    return read_windows(spark, data, [INTERMEDIATE], as_of).drop("phase_mode")


def curve_lateral_windows(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the time window from the start of each well's first curve or lateral phase to the end of its second."""
    return read_windows(spark, data, [CURVE_LATERAL], as_of).drop("phase_mode")


def section_windows(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one time window per well and hole section, dropping stale phases but keeping the well's other phases."""
    return read_section_windows(spark, data, as_of)
