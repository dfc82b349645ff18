"""Intermediate steps from operations records to time windows, for debugging where a well was filtered out."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from boreline.jobs.inputs import read_phases
from boreline.modes import CURVE_LATERAL, INTERMEDIATE, MODES
from boreline.operators import phases
from boreline.operators.series import slice_series
from boreline.plans.common import AS_OF
from boreline.schemas import WELL
from boreline.sources.scratch import checkpoint_snapshot
from boreline.sources.tables import DataLocation, read_table, read_tables

_PHASE_COLUMNS = (WELL, "well_name", "hole_section", "start_ts", "end_ts")


def scan_wells(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the well catalog for the sensor data."""
    return read_table(spark, data, "well_info")


def scan_phases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each phase with its job and well header, using the source column names from the operations records."""
    return join_job_phases(spark, data).withColumnsRenamed(
        {target: source for source, target in phases.COLUMN_MAPPING.items()}
    )


def join_job_phases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each phase to its job and well header."""
    return phases.join_job_phases(
        *read_tables(spark, data, "well_header", "well_job", "job_phase")
    )


def filter_drill_phases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter to the drilling phases of original drilling jobs."""
    return phases.filter_drill_phases(join_job_phases(spark, data))


def semi_join_catalog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Semi-join the drilling phases to the catalog on API well number, so that no phase is duplicated."""
    return filter_drill_phases(spark, data).join(
        scan_wells(spark, data), "api", "left_semi"
    )


def right_join_catalog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Right-join the catalog to the drilling phases, keeping phases with no matching well."""
    return phases.join_catalog(
        scan_wells(spark, data), filter_drill_phases(spark, data), "right"
    )


def spud_cutoff(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each catalog well's cutoff time, before which a phase is considered stale."""
    return scan_wells(spark, data).select(
        WELL, "spud", phases.spud_cutoff().alias("cutoff")
    )


def drop_stale_phases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Drop all phases of any (well, mode) group that contains a stale phase."""
    drilling_phases = phases.drill_phases(read_phases(spark, data))
    return phases.drop_stale_phases(
        phases.filter_by_modes(drilling_phases, MODES)
    ).select(*_PHASE_COLUMNS, "phase_mode")


def first_phase_per_well(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each well's earliest intermediate phase."""
    return phases.first_phase_per_well(
        read_phases(spark, data, INTERMEDIATE.sections)
    ).select(*_PHASE_COLUMNS)


def order_sections(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Number each well's curve and lateral phases in the order used to build its time window."""
    drilling_phases = checkpoint_snapshot(
        phases.drill_phases(read_phases(spark, data, CURVE_LATERAL.sections)).select(
            *_PHASE_COLUMNS
        )
    ).frame
    nulls_last_key = struct(
        *(field for name in phases.PHASE_ORDER for field in (isnull(name), col(name)))
    )
    series = slice_series(
        drilling_phases.withColumn("sort_key", nulls_last_key),
        [WELL],
        ["sort_key"],
        col("hole_section"),
    )
    return series.numbered("phase_no").select(*_PHASE_COLUMNS, "phase_no")


def phase_bounds(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each well's time window for both modes, with a null end time if drilling is still in progress."""
    return phases.phase_bounds(phases.summarise_phases(read_phases(spark, data)))


def close_open_phase(
    spark: SparkSession, data: DataLocation, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the drilling phases, filling null end times with ``as_of``."""
    drilling_phases = phases.drill_phases(read_phases(spark, data))
    return drilling_phases.withColumn("end_ts", phases.close_open_phase(as_of)).select(
        *_PHASE_COLUMNS
    )
