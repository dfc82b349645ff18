"""Shared defaults and I/O helpers for the predefined queries."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.jobs.inputs import read_phases
from boreline.modes import MODES, Mode
from boreline.operators.phases import phase_windows, section_windows
from boreline.sources.scratch import new_scratch_path
from boreline.sources.tables import DataLocation, read_table

# Default end time for open phases, fixed so that query results are reproducible.
AS_OF = datetime(2024, 3, 1)

# Default hole size range for BHA reports, in inches. Both bounds are exclusive.
HOLE_SIZES = (6.75, 12.25)

_log = logging.getLogger(__name__)


def read_traces(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the raw sensor samples."""
    return read_table(spark, data, "traces")


def read_windows(
    spark: SparkSession,
    data: DataLocation,
    modes: Sequence[Mode] = MODES,
    as_of: datetime | None = AS_OF,
) -> DataFrame:
    """Return the time window for each catalog well and mode."""
    return phase_windows(read_phases(spark, data), modes, as_of)


def read_section_windows(
    spark: SparkSession, data: DataLocation, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return the time window for each catalog well and hole section."""
    return section_windows(read_phases(spark, data), as_of)


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Log and return the job's subfolder of ``output``, or a new shared scratch path if ``output`` is None.

    Using a dedicated subfolder means that overwriting a job's result never affects anything else in ``output``.
    """
    folder = (
        new_scratch_path(spark, name)
        if output is None
        else f"{str(output).rstrip('/')}/{name}"
    )
    _log.log(
        logging.WARNING if output is None else logging.INFO,
        "the job keeps its files in %s",
        folder,
    )
    return folder
