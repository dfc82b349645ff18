"""Read the well catalog and operations records, the first step of most jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from boreline.operators.phases import PhaseRecords
from boreline.operators.samples import filter_wells
from boreline.schemas import HOLE_SECTIONS
from boreline.sources.tables import DataLocation, read_tables


def read_phases(
    spark: SparkSession,
    data: DataLocation,
    sections: Sequence[str] = HOLE_SECTIONS,
    well_ids: Iterable[int] | None = None,
) -> PhaseRecords:
    """Read catalog wells, optionally filtered by ``well_ids``, and the drilling phases of the given sections."""
    catalog, header, job, phase = read_tables(
        spark, data, "well_info", "well_header", "well_job", "job_phase"
    )
    return PhaseRecords.from_tables(
        filter_wells(catalog, well_ids), header, job, phase, sections
    )
